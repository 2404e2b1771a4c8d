-- Code dictionaries of the five profile text columns over the training users.
WITH @include(_feature_steps)
SELECT column_name, value, code FROM dict
