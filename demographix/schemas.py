"""Declared schemas of the seven input tables.

Column names and their order follow the source exports; every column except
the first may be null.
"""

from __future__ import annotations

from pyspark.sql import types as T

AGE_TRAIN = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("age_group", T.IntegerType()),
])

AGE_TEST = T.StructType([
    T.StructField("uid", T.LongType()),
])

USER_BASIC_INFO = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("prodName", T.StringType()),
    T.StructField("ramCapacity", T.DoubleType()),
    T.StructField("ramLeftRation", T.DoubleType()),
    T.StructField("romCapacity", T.DoubleType()),
    T.StructField("romLeftRation", T.DoubleType()),
    T.StructField("color", T.StringType()),
    T.StructField("fontSize", T.DoubleType()),
    T.StructField("ct", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("os", T.DoubleType()),
])

USER_BEHAVIOR_INFO = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("bootTimes", T.LongType()),
    T.StructField("AFuncTimes", T.DoubleType()),
    T.StructField("BFuncTimes", T.DoubleType()),
    T.StructField("CFuncTimes", T.DoubleType()),
    T.StructField("DFuncTimes", T.DoubleType()),
    T.StructField("EFuncTimes", T.DoubleType()),
    T.StructField("FFuncTimes", T.DoubleType()),
    T.StructField("FFuncSum", T.DoubleType()),
])

USER_APP_ACTIVED = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("appId", T.StringType()),
])

USER_APP_USAGE = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("appId", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("times", T.LongType()),
    T.StructField("use_date", T.StringType()),
])

APP_INFO = T.StructType([
    T.StructField("appId", T.StringType()),
    T.StructField("category", T.StringType()),
])

USER_APP_LAUNCH = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("appId", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("duration", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "age_train": AGE_TRAIN,
    "age_test": AGE_TEST,
    "user_basic_info": USER_BASIC_INFO,
    "user_behavior_info": USER_BEHAVIOR_INFO,
    "user_app_actived": USER_APP_ACTIVED,
    "user_app_usage": USER_APP_USAGE,
    "app_info": APP_INFO,
    "user_app_launch": USER_APP_LAUNCH,
}

# The tables that features and models are built from.
TABLES = tuple(name for name in SCHEMAS if name != "user_app_launch")

# Profile columns that are coded with dictionaries, in feature order.
CODED_COLUMNS = ("city", "prodName", "color", "carrier", "ct")

BEHAVIOR_COLUMNS = tuple(f.name for f in USER_BEHAVIOR_INFO.fields[1:])

MEMORY_COLUMNS = ("ramCapacity", "ramLeftRation", "romCapacity", "romLeftRation")
