"""Credit-specific names and settings used by the ready-made jobs."""

# The not-employed sentinel of DAYS_EMPLOYED and of the DAYS_* columns of earlier applications.
DAYS_SENTINEL = 365243

# Decision policies: name, threshold on the default probability, label (default: Modéré).
POLICIES = [
    ("Faible", 0.05, "Très faible risque de refus"),
    ("Modéré", 0.17, "Risque modéré de refus"),
    ("Neutre", 0.50, "Risque neutre de refus"),
    ("Elevé", 0.70, "Risque élevé de refus"),
]
DEFAULT_POLICY = "Modéré"

# Business costs of a missed default (fn) and a wrongly refused client (fp).
COST_FN = (5, 10, 15)
COST_FP = (1, 2, 5)

# Fixed decision scenarios: (threshold, cost_fn, cost_fp).
SCENARIOS = [(0.17, 5, 1), (0.50, 5, 5), (0.28, 15, 5)]

# Attributes whose default rates are profiled.
RISK_CATEGORIES = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_EDUCATION_TYPE", "NAME_HOUSING_TYPE",
                   "NAME_INCOME_TYPE", "NAME_FAMILY_STATUS", "FLAG_OWN_CAR"]

# History categories profiled per table.
HISTORY_CATEGORIES = {
    "bureau": ["CREDIT_ACTIVE", "CREDIT_CURRENCY"],
    "previous_application": ["NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS", "NAME_PAYMENT_TYPE"],
}

# Applicant card fields: (section, fields).
CARD_FIELDS = [
    ("personal", ["CODE_GENDER", "CNT_CHILDREN", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_FAMILY_STATUS",
                  "NAME_HOUSING_TYPE", "NAME_EDUCATION_TYPE", "NAME_INCOME_TYPE", "OCCUPATION_TYPE",
                  "AMT_INCOME_TOTAL"]),
    ("credit", ["NAME_CONTRACT_TYPE", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]),
]

# Variables compared against the population.
POSITION_NUMERIC = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "EXT_SOURCE_2"]
POSITION_CATEGORICAL = ["CODE_GENDER", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "OCCUPATION_TYPE",
                        "NAME_INCOME_TYPE"]

# Binary attributes encoded 0/1, and multi-valued attributes expanded to indicators.
BINARY_ENCODED = ["NAME_CONTRACT_TYPE", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
ONE_HOT = ["CODE_GENDER", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
           "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START",
           "ORGANIZATION_TYPE", "FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE",
           "EMERGENCYSTATE_MODE"]

# Inputs of the polynomial terms, in naming order.
POLYNOMIAL_INPUTS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH"]

# Numeric applicant columns imputed by the median in the stand-alone imputation job.
IMPUTED_COLUMNS = ["AMT_ANNUITY", "AMT_GOODS_PRICE", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
                   "OWN_CAR_AGE", "CNT_FAM_MEMBERS", "DAYS_LAST_PHONE_CHANGE", "AMT_REQ_CREDIT_BUREAU_YEAR",
                   "APARTMENTS_AVG"]

# Columns rescaled in the stand-alone scaling job.
SCALED_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "DAYS_BIRTH", "EXT_SOURCE_2", "CNT_CHILDREN"]

# Age band edges in years.
AGE_EDGES = list(range(20, 71, 5))

# Large history tables profiled with approximate quartiles.
LARGE_HISTORY = ["bureau_balance", "installments_payments", "pos_cash_balance", "credit_card_balance"]
