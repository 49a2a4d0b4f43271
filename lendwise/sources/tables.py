"""Named parquet tables in a data folder, and the application schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APPLICATIONS = "loan_applications"
TICKER_LINES = "ticker_lines"
EXTRACT_LINES = "extract_lines"
LANDING_LINES = "landing_lines"
KNN_TRAIN_LINES = "knn_train_lines"
KNN_QUERY_LINES = "knn_query_lines"
KNN_TRUTH_LINES = "knn_truth_lines"
DATA_DICTIONARY = "data_dictionary"


# Numbered text lines of a named file (ticker lists, extracts, vector files).
LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType(), False),
                            T.StructField("file_name", T.StringType(), True),
                            T.StructField("line", T.StringType(), True)])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes unused columns."""
    return spark.read.parquet(table_path(folder, name))


def applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, APPLICATIONS)


# Columns of the application table, in table order, grouped by type runs.
_STR, _INT, _DBL, _BIG, _TS = (T.StringType(), T.IntegerType(), T.DoubleType(),
                               T.LongType(), T.TimestampType())
_APPLICATION_COLUMNS = (
    [("SK_ID_CURR", _BIG), ("TARGET", _INT)]
    + [(c, _STR) for c in ("NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY")]
    + [("CNT_CHILDREN", _INT), ("AMT_INCOME_TOTAL", _DBL), ("AMT_CREDIT", _DBL)]
    + [(c, _STR) for c in ("NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
                           "NAME_HOUSING_TYPE")]
    + [("REGION_POPULATION_RELATIVE", _DBL), ("DAYS_BIRTH", _INT)]
    + [(c, _DBL) for c in ("DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH")]
    + [(c, _INT) for c in ("FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE",
                           "FLAG_PHONE", "FLAG_EMAIL", "REGION_RATING_CLIENT",
                           "REGION_RATING_CLIENT_W_CITY")]
    + [("WEEKDAY_APPR_PROCESS_START", _STR), ("HOUR_APPR_PROCESS_START", _INT)]
    + [(c, _INT) for c in ("REG_REGION_NOT_LIVE_REGION", "REG_REGION_NOT_WORK_REGION",
                           "LIVE_REGION_NOT_WORK_REGION", "REG_CITY_NOT_LIVE_CITY",
                           "REG_CITY_NOT_WORK_CITY", "LIVE_CITY_NOT_WORK_CITY")]
    + [("ORGANIZATION_TYPE", _STR)]
    + [(c, _DBL) for c in ("OBS_30_CNT_SOCIAL_CIRCLE", "DEF_30_CNT_SOCIAL_CIRCLE",
                           "OBS_60_CNT_SOCIAL_CIRCLE", "DEF_60_CNT_SOCIAL_CIRCLE",
                           "DAYS_LAST_PHONE_CHANGE")]
    + [(f"FLAG_DOCUMENT_{i}", _INT) for i in range(2, 22)]
    + [("APPLIED_AT", _TS), ("RECEIVED_AT", _TS)]
)

APPLICATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _APPLICATION_COLUMNS])
