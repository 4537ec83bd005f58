"""DuckDB SQL fragments for parsing dirty values and defining the input datasets shared by several queries.

The dataset constants are common table expressions (CTEs) for use in a ``WITH`` clause.
"""


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces, tabs and line breaks."""
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that casts a number to double, mapping NaN and infinite values to null."""
    return f"(CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END)"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    parsed = finite_or_null_sql(f"try_cast({trim_sql(expr)} AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') THEN {parsed} END)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` integer as a date, or null if invalid."""
    return f"(CASE WHEN {expr} BETWEEN 16780101 AND 22611231 THEN try_strptime(({expr})::VARCHAR, '%Y%m%d')::DATE END)"


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


YES_NO_COLUMNS = (
    "partner",
    "dependents",
    "phone_service",
    "paperless_billing",
    "churn",
)
ADD_ON_COLUMNS = (
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
TEXT_FEATURES = (
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    *ADD_ON_COLUMNS[1:],
    "contract",
    "paperless_billing",
    "payment_method",
)

CUSTOMERS = f"""
customers AS (
    SELECT *,
        CASE WHEN {trim_sql("churn")} IN ('Yes', '1') THEN 1 WHEN {trim_sql("churn")} IN ('No', '0') THEN 0 END AS label,
        row_id IN (SELECT row_id FROM holdout_rows) AS held_out
    FROM telecom_customers
),
numeric_cells AS (
    SELECT row_id, 'senior_citizen' AS feature, senior_citizen::DOUBLE AS number FROM telecom_customers
    UNION ALL SELECT row_id, 'tenure', tenure FROM telecom_customers
    UNION ALL SELECT row_id, 'monthly_charges', {finite_or_null_sql("monthly_charges")} FROM telecom_customers
    UNION ALL SELECT row_id, 'total_charges', {parse_number_sql("total_charges")} FROM telecom_customers
),
text_cells AS (
    {expand_template("SELECT row_id, '@' AS feature, @ AS text FROM telecom_customers", TEXT_FEATURES, " UNION ALL ")}
),
cells AS (FROM numeric_cells UNION ALL BY NAME FROM text_cells)"""

CLEAN_CUSTOMERS = f"""
well_formed AS (
    SELECT *, coalesce({parse_number_sql("total_charges")}, 0) AS billed
    FROM telecom_customers
    WHERE {expand_template("@ IN ('Yes', 'No')", YES_NO_COLUMNS, " AND ")}
        AND {expand_template("@ IN ('Yes', 'No', 'No internet service', 'No phone service')", ADD_ON_COLUMNS, " AND ")}
        AND contract IN ('Month-to-month', 'One year', 'Two year')
        AND payment_method IN
            ('Bank transfer (automatic)', 'Credit card (automatic)', 'Electronic check', 'Mailed check')
        AND senior_citizen IN (0, 1) AND tenure BETWEEN 0 AND 1000 AND {finite_or_null_sql("monthly_charges")} >= 0 AND billed >= 0
),
clean AS (
    SELECT row_id, senior_citizen, (partner = 'Yes')::INT AS partner, (dependents = 'Yes')::INT AS dependents, tenure,
        {expand_template("(@ = 'Yes')::INT AS @", ("phone_service", *ADD_ON_COLUMNS))},
        CASE w.contract WHEN 'Month-to-month' THEN 0 WHEN 'One year' THEN 1 ELSE 2 END AS contract,
        (paperless_billing = 'Yes')::INT AS paperless_billing, monthly_charges, billed AS total_charges,
        (churn = 'Yes')::INT AS churn,
        coalesce(gender = 'Male', false)::INT AS gender_male,
        coalesce(internet_service = 'Fiber optic', false)::INT AS internet_service_fiber,
        coalesce(internet_service = 'No', false)::INT AS internet_service_none,
        (payment_method = 'Credit card (automatic)')::INT AS payment_credit_card,
        (payment_method = 'Electronic check')::INT AS payment_electronic_check,
        (payment_method = 'Mailed check')::INT AS payment_mailed_check,
        (payment_method LIKE '%(automatic)')::INT AS auto_pay,
        {expand_template("(w.@ = 'Yes')::INT", ("phone_service", *ADD_ON_COLUMNS), " + ")} AS num_services,
        CASE WHEN tenure <= 6 THEN 0 WHEN tenure <= 12 THEN 1 WHEN tenure <= 24 THEN 2 WHEN tenure <= 36 THEN 3
            ELSE 4 END AS tenure_bin,
        (monthly_charges > (SELECT quantile_cont(monthly_charges, 0.75) FROM well_formed))::INT AS high_charge_flag,
        CASE w.contract WHEN 'Month-to-month' THEN 0 WHEN 'One year' THEN 1 ELSE 2 END * monthly_charges
            AS contract_x_charge,
        internet_service_fiber * monthly_charges AS fiber_x_charge,
        billed / (tenure + 1) AS charges_per_tenure,
        ln(1 + monthly_charges) AS log_monthly_charges,
        ln(1 + billed) AS log_total_charges,
        (tenure <= 6)::INT AS is_new_customer
    FROM well_formed w
)"""

PRODUCTION_MODEL = """
live AS (
    SELECT * FROM (SELECT *, unnest(promotions) AS promotion FROM model_versions)
    WHERE model_name = 'churn-risk' AND promotion.stage = 'production'
    ORDER BY promotion.promoted_at DESC, model_version DESC LIMIT 1
),
terms AS (
    SELECT t.feature, t.feature AS term, t.weight, t.fill AS fill_number, t.center, t.spread
    FROM (SELECT unnest(numeric_terms) AS t FROM live)
    UNION ALL BY NAME
    SELECT t.feature, t.feature || '=' || t.category AS term, t.weight, t.fill AS fill_text, t.category
    FROM (SELECT unnest(category_terms) AS t FROM live)
)"""

# Scoring expressions over unpivoted feature values, joined to the production model's terms and grouped by customer.
TERM_INPUT = """CASE WHEN category IS NULL THEN (coalesce(number, fill_number) - center) / spread
    ELSE (coalesce(text, fill_text) = category)::DOUBLE END"""
MARGIN = f"((SELECT intercept FROM live) + sum(weight * {TERM_INPUT} ORDER BY term))"
PROBABILITY = (
    f"1 / (1 + exp(-((SELECT slope FROM live) * {MARGIN} + (SELECT shift FROM live))))"
)

SCORED_CUSTOMERS = f"""{CUSTOMERS}, {PRODUCTION_MODEL},
scored AS (
    SELECT * FROM customers JOIN (
        SELECT row_id, {MARGIN} AS margin, {PROBABILITY} AS probability
        FROM cells JOIN terms USING (feature) GROUP BY row_id
    ) USING (row_id)
)"""

SAVED_SCORES = """
usable AS (FROM model_scores WHERE probability BETWEEN 0 AND 1),
judged AS (FROM usable WHERE outcome IN (0, 1)),
tested AS (FROM judged WHERE data_split = 'test'),
out_of_fold AS (FROM judged WHERE data_split = 'train')"""
