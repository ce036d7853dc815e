"""SQL fragments shared by the SQL statements of job results (DuckDB dialect)."""


def half_up(num: str, den: str, places: int = 2) -> str:
    """``num / den`` rounded half away from zero, exactly, for a numerator
    with at most six decimals and an integer denominator; NULL when den = 0."""
    n = f"CAST(round(({num}) * 1000000) AS HUGEINT)"
    d = f"(CAST(({den}) AS HUGEINT) * 1000000)"
    scale = 10 ** places
    return (
        f"(CASE WHEN ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * ((2 * {scale} * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / {scale} END)"
    )


# Purchase rows after filling missing returns with 0 and dropping rows with
# missing, NaN, negative or inconsistent measures.
CLEAN_CTE = """
filled AS (
  SELECT * REPLACE (
    CASE WHEN returned IS NULL OR isnan(returned) THEN 0.0 ELSE returned END AS returned)
  FROM purchases
),
clean AS (
  SELECT * FROM filled
  WHERE price IS NOT NULL AND price >= 0
    AND quantity IS NOT NULL AND quantity >= 0
    AND amount IS NOT NULL AND amount >= 0
    AND NOT isnan(returned) AND returned >= 0
    AND churn IS NOT NULL AND churn >= 0
    AND CAST(price AS HUGEINT) * quantity = amount
)"""
