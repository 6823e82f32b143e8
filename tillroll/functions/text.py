"""Helpers for quoting, parsing, decoding and normalising text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one quoted or unquoted field and its trailing comma. Possessive quantifiers prevent
# backtracking, so long fields match in linear time.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def quote_name(name: str) -> str:
    """Quote a column or table name for use as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote ``text`` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def split_csv_line(line: str) -> Column:
    """Split a CSV line into a variable-length array of fields.

    Fields may be quoted, with embedded quotes escaped by doubling. Backslashes are literal.
    """
    unquote_expr = """if(field like '"%"',
                     replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    parse_expr = f"transform(regexp_extract_all({line} || ',', r'{_CSV_FIELD}'), field -> {unquote_expr})"
    return F.expr(
        f"""if(contains({line}, '"'), {parse_expr}, split({line}, ',', -1))"""
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a path or partition directory name, preserving plus signs."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def normalise_label(label: str) -> Column:
    """Normalise a label to Unicode NFC, lowercase and trim it, and collapse repeated spaces.

    Spark has no built-in Unicode normalisation, so this calls its bundled ICU library.
    """
    nfc_expr = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {label}, false)"
    return F.expr(f"regexp_replace(trim(lower({nfc_expr})), ' +', ' ')")
