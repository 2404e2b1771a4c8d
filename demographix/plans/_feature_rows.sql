-- One row per user and feature, after the steps that build the features.
@include(_feature_steps), feature_rows AS (
  SELECT f.uid, CAST(unnest(range(1, 34)) AS INTEGER) AS position,
         unnest(['gender', 'city', 'prodName', 'ramCapacity', 'ramLeftRation', 'romCapacity',
          'romLeftRation', 'color', 'ct', 'carrier', 'os', 'bootTimes', 'AFuncTimes',
          'BFuncTimes', 'CFuncTimes', 'DFuncTimes', 'EFuncTimes', 'FFuncTimes', 'FFuncSum',
          'usage_cnt', 'usage_appid_cnt', 'usage_date_cnt', 'duration_mean', 'duration_max',
          'duration_std', 'times_mean', 'times_max', 'times_std', 'category_cnt',
          'most_time_category', 'peak_times', 'most_duration_category', 'app_cnt']) AS feature,
         unnest([f.gender, f.city, f.prodName, f.ramCapacity, f.ramLeftRation, f.romCapacity,
          f.romLeftRation, f.color, f.ct, f.carrier, f.os, f.bootTimes, f.AFuncTimes,
          f.BFuncTimes, f.CFuncTimes, f.DFuncTimes, f.EFuncTimes, f.FFuncTimes, f.FFuncSum,
          f.usage_cnt, f.usage_appid_cnt, f.usage_date_cnt, f.duration_mean, f.duration_max,
          f.duration_std, f.times_mean, f.times_max, f.times_std, f.category_cnt,
          f.most_time_category, f.peak_times, f.most_duration_category, f.app_cnt]::DOUBLE[]) AS value
  FROM features f
)
