-- The cleaned device table: one row per uid, fills and mean imputation.
WITH @include(_feature_steps)
SELECT * FROM basic_clean
