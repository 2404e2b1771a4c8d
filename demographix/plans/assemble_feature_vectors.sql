-- Each training user's 33 features as one array of doubles.
WITH @include(_feature_steps)
SELECT f.uid, coalesce(l.age_group, 0) AS age_group,
       [CAST(f.gender AS DOUBLE), f.city, f.prodName, f.ramCapacity, f.ramLeftRation,
        f.romCapacity, f.romLeftRation, f.color, f.ct, f.carrier, f.os, f.bootTimes,
        f.AFuncTimes, f.BFuncTimes, f.CFuncTimes, f.DFuncTimes, f.EFuncTimes, f.FFuncTimes,
        f.FFuncSum, f.usage_cnt, f.usage_appid_cnt, f.usage_date_cnt, f.duration_mean,
        f.duration_max, f.duration_std, f.times_mean, f.times_max, f.times_std,
        f.category_cnt, f.most_time_category, f.peak_times, f.most_duration_category,
        f.app_cnt]::DOUBLE[] AS features
FROM labels l JOIN features f ON l.uid = f.uid
