-- The 33 features of every test user, coded with the training dictionaries.
WITH @include(_feature_steps)
SELECT f.* FROM test_users t JOIN features f ON t.uid = f.uid
