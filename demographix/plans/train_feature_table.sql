-- The 33 features and the label of every training user.
WITH @include(_feature_steps)
SELECT f.uid, coalesce(l.age_group, 0) AS age_group, f.* EXCLUDE (uid)
FROM labels l JOIN features f ON l.uid = f.uid
