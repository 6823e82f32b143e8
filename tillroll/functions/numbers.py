"""SQL builders for strict numeric parsing. String inputs are column names or SQL expressions."""

from pyspark.sql.types import DataType, IntegralType

# Capture groups: integer digits, fractional digits and exponent.
_DECIMAL = r"\A *+[+-]?+(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?+\d++))?+ *+\z"
_PLAIN_INTEGER = r"\A[+-]?+\d++\z"

# Fast path: short values without an exponent cannot overflow. Nearly all values match this
# pattern and need no further validation.
_PLAIN_DECIMAL = r"\A-?+\d{1,99}+\.?+\d*+\z"


def decimal_sql(text: str) -> str:
    """Return SQL that parses a decimal string as a finite double, yielding null if invalid.

    A sign, an exponent and surrounding spaces are allowed.
    """
    value = f"try_cast({text} as double)"
    is_finite = f"{text} rlike r'{_DECIMAL}' and abs({value}) < double('inf')"
    return f"if({text} rlike r'{_PLAIN_DECIMAL}' or {is_finite}, {value}, null)"


def integer_sql(text: str, sql_type: str = "bigint") -> str:
    """Return SQL that parses an integral value, such as ``2.0`` or ``1e3``, as ``sql_type``.

    Invalid, fractional and out-of-range values yield null.
    """
    int_part, frac_part, exponent = (
        f"regexp_extract({text}, r'{_DECIMAL}', {n})" for n in (1, 2, 3)
    )
    significant_digits = f"length(trim(trailing '0' from {int_part} || {frac_part}))"
    return f"""case when {text} rlike r'{_PLAIN_INTEGER}' then try_cast({text} as {sql_type})
                    when not {text} rlike r'{_DECIMAL}' then null
                    when {significant_digits} = 0 then 0
                    when {significant_digits} - length({int_part}) <= nvl(try_cast({exponent} as double), 0)
                    then try_cast(try_cast({text} as decimal(20, 0)) as {sql_type}) end"""


def number_sql(text: str, data_type: DataType) -> str:
    """Return SQL that parses ``text`` as a numeric ``data_type``, yielding null if invalid."""
    if isinstance(data_type, IntegralType):
        return integer_sql(text, data_type.simpleString())
    return decimal_sql(text)
