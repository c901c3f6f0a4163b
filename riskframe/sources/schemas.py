"""Declared schemas of the raw credit tables.

Each schema is a Spark DDL string giving the column names and types in file
order, as the source extracts deliver them. Reading with a declared schema
lets a job fail fast on a file that changed shape instead of inferring
something different on every run.
"""

APPLICATION_TRAIN = (
    "`SK_ID_CURR` BIGINT, `TARGET` BIGINT, `NAME_CONTRACT_TYPE` STRING, `CODE_GENDER` STRING,"
    "`FLAG_OWN_CAR` STRING, `FLAG_OWN_REALTY` STRING, `CNT_CHILDREN` BIGINT, `AMT_INCOME_TOTAL` DOUBLE,"
    "`AMT_CREDIT` DOUBLE, `AMT_ANNUITY` DOUBLE, `AMT_GOODS_PRICE` DOUBLE, `NAME_TYPE_SUITE` STRING,"
    "`NAME_INCOME_TYPE` STRING, `NAME_EDUCATION_TYPE` STRING, `NAME_FAMILY_STATUS` STRING,"
    "`NAME_HOUSING_TYPE` STRING, `REGION_POPULATION_RELATIVE` DOUBLE, `DAYS_BIRTH` BIGINT,"
    "`DAYS_EMPLOYED` BIGINT, `DAYS_REGISTRATION` DOUBLE, `DAYS_ID_PUBLISH` BIGINT, `OWN_CAR_AGE` DOUBLE,"
    "`FLAG_MOBIL` BIGINT, `FLAG_EMP_PHONE` BIGINT, `FLAG_WORK_PHONE` BIGINT, `FLAG_CONT_MOBILE` BIGINT,"
    "`FLAG_PHONE` BIGINT, `FLAG_EMAIL` BIGINT, `OCCUPATION_TYPE` STRING, `CNT_FAM_MEMBERS` DOUBLE,"
    "`REGION_RATING_CLIENT` BIGINT, `REGION_RATING_CLIENT_W_CITY` BIGINT,"
    "`WEEKDAY_APPR_PROCESS_START` STRING, `HOUR_APPR_PROCESS_START` BIGINT,"
    "`REG_REGION_NOT_LIVE_REGION` BIGINT, `REG_REGION_NOT_WORK_REGION` BIGINT,"
    "`LIVE_REGION_NOT_WORK_REGION` BIGINT, `REG_CITY_NOT_LIVE_CITY` BIGINT,"
    "`REG_CITY_NOT_WORK_CITY` BIGINT, `LIVE_CITY_NOT_WORK_CITY` BIGINT, `ORGANIZATION_TYPE` STRING,"
    "`EXT_SOURCE_1` DOUBLE, `EXT_SOURCE_2` DOUBLE, `EXT_SOURCE_3` DOUBLE, `APARTMENTS_AVG` DOUBLE,"
    "`BASEMENTAREA_AVG` DOUBLE, `YEARS_BEGINEXPLUATATION_AVG` DOUBLE, `YEARS_BUILD_AVG` DOUBLE,"
    "`COMMONAREA_AVG` DOUBLE, `ELEVATORS_AVG` DOUBLE, `ENTRANCES_AVG` DOUBLE, `FLOORSMAX_AVG` DOUBLE,"
    "`FLOORSMIN_AVG` DOUBLE, `LANDAREA_AVG` DOUBLE, `LIVINGAPARTMENTS_AVG` DOUBLE,"
    "`LIVINGAREA_AVG` DOUBLE, `NONLIVINGAPARTMENTS_AVG` DOUBLE, `NONLIVINGAREA_AVG` DOUBLE,"
    "`APARTMENTS_MODE` DOUBLE, `BASEMENTAREA_MODE` DOUBLE, `YEARS_BEGINEXPLUATATION_MODE` DOUBLE,"
    "`YEARS_BUILD_MODE` DOUBLE, `COMMONAREA_MODE` DOUBLE, `ELEVATORS_MODE` DOUBLE,"
    "`ENTRANCES_MODE` DOUBLE, `FLOORSMAX_MODE` DOUBLE, `FLOORSMIN_MODE` DOUBLE, `LANDAREA_MODE` DOUBLE,"
    "`LIVINGAPARTMENTS_MODE` DOUBLE, `LIVINGAREA_MODE` DOUBLE, `NONLIVINGAPARTMENTS_MODE` DOUBLE,"
    "`NONLIVINGAREA_MODE` DOUBLE, `APARTMENTS_MEDI` DOUBLE, `BASEMENTAREA_MEDI` DOUBLE,"
    "`YEARS_BEGINEXPLUATATION_MEDI` DOUBLE, `YEARS_BUILD_MEDI` DOUBLE, `COMMONAREA_MEDI` DOUBLE,"
    "`ELEVATORS_MEDI` DOUBLE, `ENTRANCES_MEDI` DOUBLE, `FLOORSMAX_MEDI` DOUBLE, `FLOORSMIN_MEDI` DOUBLE,"
    "`LANDAREA_MEDI` DOUBLE, `LIVINGAPARTMENTS_MEDI` DOUBLE, `LIVINGAREA_MEDI` DOUBLE,"
    "`NONLIVINGAPARTMENTS_MEDI` DOUBLE, `NONLIVINGAREA_MEDI` DOUBLE, `FONDKAPREMONT_MODE` STRING,"
    "`HOUSETYPE_MODE` STRING, `TOTALAREA_MODE` DOUBLE, `WALLSMATERIAL_MODE` STRING,"
    "`EMERGENCYSTATE_MODE` STRING, `OBS_30_CNT_SOCIAL_CIRCLE` DOUBLE, `DEF_30_CNT_SOCIAL_CIRCLE` DOUBLE,"
    "`OBS_60_CNT_SOCIAL_CIRCLE` DOUBLE, `DEF_60_CNT_SOCIAL_CIRCLE` DOUBLE,"
    "`DAYS_LAST_PHONE_CHANGE` DOUBLE, `FLAG_DOCUMENT_2` BIGINT, `FLAG_DOCUMENT_3` BIGINT,"
    "`FLAG_DOCUMENT_4` BIGINT, `FLAG_DOCUMENT_5` BIGINT, `FLAG_DOCUMENT_6` BIGINT,"
    "`FLAG_DOCUMENT_7` BIGINT, `FLAG_DOCUMENT_8` BIGINT, `FLAG_DOCUMENT_9` BIGINT,"
    "`FLAG_DOCUMENT_10` BIGINT, `FLAG_DOCUMENT_11` BIGINT, `FLAG_DOCUMENT_12` BIGINT,"
    "`FLAG_DOCUMENT_13` BIGINT, `FLAG_DOCUMENT_14` BIGINT, `FLAG_DOCUMENT_15` BIGINT,"
    "`FLAG_DOCUMENT_16` BIGINT, `FLAG_DOCUMENT_17` BIGINT, `FLAG_DOCUMENT_18` BIGINT,"
    "`FLAG_DOCUMENT_19` BIGINT, `FLAG_DOCUMENT_20` BIGINT, `FLAG_DOCUMENT_21` BIGINT,"
    "`AMT_REQ_CREDIT_BUREAU_HOUR` DOUBLE, `AMT_REQ_CREDIT_BUREAU_DAY` DOUBLE,"
    "`AMT_REQ_CREDIT_BUREAU_WEEK` DOUBLE, `AMT_REQ_CREDIT_BUREAU_MON` DOUBLE,"
    "`AMT_REQ_CREDIT_BUREAU_QRT` DOUBLE, `AMT_REQ_CREDIT_BUREAU_YEAR` DOUBLE"
)
BUREAU = (
    "`SK_ID_CURR` BIGINT, `SK_ID_BUREAU` BIGINT, `CREDIT_ACTIVE` STRING, `CREDIT_CURRENCY` STRING,"
    "`DAYS_CREDIT` BIGINT, `CREDIT_DAY_OVERDUE` BIGINT, `DAYS_CREDIT_ENDDATE` DOUBLE,"
    "`DAYS_ENDDATE_FACT` DOUBLE, `AMT_CREDIT_MAX_OVERDUE` DOUBLE, `CNT_CREDIT_PROLONG` BIGINT,"
    "`AMT_CREDIT_SUM` DOUBLE, `AMT_CREDIT_SUM_DEBT` DOUBLE, `AMT_CREDIT_SUM_LIMIT` DOUBLE,"
    "`AMT_CREDIT_SUM_OVERDUE` DOUBLE, `CREDIT_TYPE` STRING, `DAYS_CREDIT_UPDATE` BIGINT,"
    "`AMT_ANNUITY` DOUBLE"
)
BUREAU_BALANCE = (
    "`SK_ID_BUREAU` BIGINT, `MONTHS_BALANCE` BIGINT, `STATUS` STRING"
)
PREVIOUS_APPLICATION = (
    "`SK_ID_PREV` BIGINT, `SK_ID_CURR` BIGINT, `NAME_CONTRACT_TYPE` STRING, `AMT_ANNUITY` DOUBLE,"
    "`AMT_APPLICATION` DOUBLE, `AMT_CREDIT` DOUBLE, `AMT_DOWN_PAYMENT` DOUBLE, `AMT_GOODS_PRICE` DOUBLE,"
    "`WEEKDAY_APPR_PROCESS_START` STRING, `HOUR_APPR_PROCESS_START` BIGINT,"
    "`FLAG_LAST_APPL_PER_CONTRACT` STRING, `NFLAG_LAST_APPL_IN_DAY` BIGINT, `RATE_DOWN_PAYMENT` DOUBLE,"
    "`RATE_INTEREST_PRIMARY` DOUBLE, `RATE_INTEREST_PRIVILEGED` DOUBLE, `NAME_CASH_LOAN_PURPOSE` STRING,"
    "`NAME_CONTRACT_STATUS` STRING, `DAYS_DECISION` BIGINT, `NAME_PAYMENT_TYPE` STRING,"
    "`CODE_REJECT_REASON` STRING, `NAME_TYPE_SUITE` STRING, `NAME_CLIENT_TYPE` STRING,"
    "`NAME_GOODS_CATEGORY` STRING, `NAME_PORTFOLIO` STRING, `NAME_PRODUCT_TYPE` STRING,"
    "`CHANNEL_TYPE` STRING, `SELLERPLACE_AREA` BIGINT, `NAME_SELLER_INDUSTRY` STRING,"
    "`CNT_PAYMENT` DOUBLE, `NAME_YIELD_GROUP` STRING, `PRODUCT_COMBINATION` STRING,"
    "`DAYS_FIRST_DRAWING` DOUBLE, `DAYS_FIRST_DUE` DOUBLE, `DAYS_LAST_DUE_1ST_VERSION` DOUBLE,"
    "`DAYS_LAST_DUE` DOUBLE, `DAYS_TERMINATION` DOUBLE, `NFLAG_INSURED_ON_APPROVAL` DOUBLE"
)
POS_CASH_BALANCE = (
    "`SK_ID_PREV` BIGINT, `SK_ID_CURR` BIGINT, `MONTHS_BALANCE` BIGINT, `CNT_INSTALMENT` DOUBLE,"
    "`CNT_INSTALMENT_FUTURE` DOUBLE, `NAME_CONTRACT_STATUS` STRING, `SK_DPD` BIGINT, `SK_DPD_DEF` BIGINT"
)
INSTALLMENTS_PAYMENTS = (
    "`SK_ID_PREV` BIGINT, `SK_ID_CURR` BIGINT, `NUM_INSTALMENT_VERSION` DOUBLE,"
    "`NUM_INSTALMENT_NUMBER` BIGINT, `DAYS_INSTALMENT` DOUBLE, `DAYS_ENTRY_PAYMENT` DOUBLE,"
    "`AMT_INSTALMENT` DOUBLE, `AMT_PAYMENT` DOUBLE"
)
CREDIT_CARD_BALANCE = (
    "`SK_ID_PREV` BIGINT, `SK_ID_CURR` BIGINT, `MONTHS_BALANCE` BIGINT, `AMT_BALANCE` DOUBLE,"
    "`AMT_CREDIT_LIMIT_ACTUAL` BIGINT, `AMT_DRAWINGS_ATM_CURRENT` DOUBLE, `AMT_DRAWINGS_CURRENT` DOUBLE,"
    "`AMT_DRAWINGS_OTHER_CURRENT` DOUBLE, `AMT_DRAWINGS_POS_CURRENT` DOUBLE,"
    "`AMT_INST_MIN_REGULARITY` DOUBLE, `AMT_PAYMENT_CURRENT` DOUBLE, `AMT_PAYMENT_TOTAL_CURRENT` DOUBLE,"
    "`AMT_RECEIVABLE_PRINCIPAL` DOUBLE, `AMT_RECIVABLE` DOUBLE, `AMT_TOTAL_RECEIVABLE` DOUBLE,"
    "`CNT_DRAWINGS_ATM_CURRENT` DOUBLE, `CNT_DRAWINGS_CURRENT` BIGINT,"
    "`CNT_DRAWINGS_OTHER_CURRENT` DOUBLE, `CNT_DRAWINGS_POS_CURRENT` DOUBLE,"
    "`CNT_INSTALMENT_MATURE_CUM` DOUBLE, `NAME_CONTRACT_STATUS` STRING, `SK_DPD` BIGINT,"
    "`SK_DPD_DEF` BIGINT"
)
COLUMN_DESCRIPTIONS = (
    "`entry_id` BIGINT, `Table` STRING, `Row` STRING, `Description` STRING, `Special` STRING"
)
SCORE_REQUESTS = (
    "`request_id` BIGINT, `received_at` TIMESTAMP, `requested_at` TIMESTAMP, `route` STRING,"
    "`client_id` BIGINT, `seuil_nom` STRING, `feat_number` BIGINT, `feat_name` STRING,"
    "`variables` ARRAY<STRING>"
)

# application_test carries the same columns as application_train without TARGET.
APPLICATION_TEST = APPLICATION_TRAIN.replace("`TARGET` BIGINT, ", "")

# Table name -> declared schema.
DECLARED = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "column_descriptions": COLUMN_DESCRIPTIONS,
    "score_requests": SCORE_REQUESTS,
}

# The eight raw credit tables, parents before children.
CREDIT_TABLES = [
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
]

# Identifying key of each table: null keys are quarantined on ingest.
IDENTIFYING_KEY = {
    "application_train": "SK_ID_CURR",
    "application_test": "SK_ID_CURR",
    "bureau": "SK_ID_BUREAU",
    "bureau_balance": "SK_ID_BUREAU",
    "previous_application": "SK_ID_PREV",
    "pos_cash_balance": "SK_ID_PREV",
    "installments_payments": "SK_ID_PREV",
    "credit_card_balance": "SK_ID_PREV",
    "column_descriptions": "entry_id",
}
