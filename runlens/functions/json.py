"""JSON access with the semantics of the log views.

Payloads are parsed once to VARIANT. A *scalar* lookup returns the text of a string,
number or boolean and NULL for an object, an array, JSON null or a missing key. A
*fragment* lookup returns the JSON text of an object or array and NULL otherwise.

VARIANT would respell some numbers: 1.50 as 1.5, 1e3 as 1000.0. So the parse keeps them as
marked strings and every lookup here takes the mark off again. Read values through these
functions, and whole VARIANT values through ``json_text``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_CONTAINER_START = r"^\s*[\[{]"

# Standard JSON only, with strings of any length (the default ends at 20 million characters).
_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Follows a document, to tell that nothing else does.
_END_MARK = '{"end":true}'

# A noncharacter, which Unicode sets aside for marks that never leave a program.
NUMBER_MARK = "\ufdd0"

# A number that VARIANT would respell: with a fraction, an exponent or over 18 digits.
_RESPELLED = r"-?(?:[0-9]+[.eE]|[0-9]{19})"
_HAS_RESPELLED = rf'(?:^|"\s*:|[\[,])\s*{_RESPELLED}'
# Group 1 runs over strings, short integers and all else up to the next such number, group 2.
# Possessive repeats keep the match linear and off the stack for texts of any length.
_UP_TO_RESPELLED = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]{1,18}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])"
)


def _mark_numbers(text: Column) -> Column:
    """``text`` with every number that VARIANT would respell as a marked string."""
    marked = F.regexp_replace(text, _UP_TO_RESPELLED, f'$1"{NUMBER_MARK}$2"')
    return F.when(text.rlike(_HAS_RESPELLED), marked).otherwise(text)


def json_text(v: Column) -> Column:
    """JSON text of a parsed value, with its numbers as they were sent."""
    text = F.to_json(v)
    plain = F.regexp_replace(text, f'"{NUMBER_MARK}([-+.0-9eE]+)"', "$1")
    return F.when(text.contains(NUMBER_MARK), plain).otherwise(text)


def _exact_value(number: Column) -> Column:
    """One spelling for every way to write a number: 1.50 and 15e-1 are 15e-1, 1e3 is 1000."""
    def part(group: int) -> Column:
        return F.regexp_extract(number, r"^(-?)([0-9]+)\.?([0-9]*)(?:[eE]([-+]?[0-9]+))?$", group)

    digits = F.ltrim(F.concat(part(2), part(3)), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    power = F.coalesce(part(4).try_cast("decimal(38,0)"), F.lit(0)) - F.length(part(3)) + F.length(digits) - F.length(kept)
    # VARIANT writes whole numbers of up to 18 digits itself, without an exponent.
    short = (power >= 0) & (power + F.length(kept) <= 18)
    return (
        F.when(kept == "", F.lit("0"))
        .when(short, F.concat(part(1), F.rpad(kept, F.length(kept) + power.cast("int"), F.lit("0"))))
        .otherwise(F.concat(part(1), kept, F.lit("e"), power.cast("string")))
    )


def canonical_json(v: Column) -> Column:
    """One text for all JSON texts that are equal as JSON, given the parse of any of them.

    Members come in the order of their names, strings in one form of escapes, and numbers by
    their exact value. Case, array order and null members tell texts apart.
    """
    parts = F.split(F.to_json(v), f'"{NUMBER_MARK}')

    def spelled(part: Column, i: Column) -> Column:
        rest = F.substring(part, F.instr(part, '"') + 1, F.length(part))
        return F.when(i == 0, part).otherwise(F.concat(_exact_value(F.substring_index(part, '"', 1)), rest))

    return F.array_join(F.transform(parts, spelled), "")


def _whole_document(text: Column, kind: str, is_end, value) -> Column:
    """``value`` of the one JSON document that ``text`` consists of, read as ``kind``.

    The parser stops at the end of a document and ignores what follows. So the text is read
    as the first of two array elements: anything after the document breaks the array or
    keeps the end mark from being the second one. The one-element array around the parse
    lets both checks share it.
    """
    read = F.from_json(F.concat(F.lit("["), _mark_numbers(text), F.lit(f",{_END_MARK}]")), f"array<{kind}>", _OPTIONS)

    def checked(a: Column) -> Column:
        return F.when((F.size(a) == 2) & is_end(F.get(a, F.lit(1))), value(F.get(a, F.lit(0))))

    return F.get(F.transform(F.array(read), checked), F.lit(0))


def parse_json(col: Column | str) -> Column:
    """Text to VARIANT; NULL for NULL or malformed text, also for text after the document."""
    c = F.col(col) if isinstance(col, str) else col
    return _whole_document(c, "variant", lambda e: F.try_variant_get(e, "$.end", "boolean"), lambda v: v)


def string_value(text: Column) -> Column:
    """The text that a JSON string literal stands for, of any length; NULL for a malformed one.

    The literal is read as a string, not as VARIANT, whose size is limited.
    """
    return _whole_document(text, "string", lambda e: e == _END_MARK, lambda v: v)


def parse_records(line: Column) -> Column:
    """The ``records`` array of a JSON object as VARIANT elements; NULL without one.

    Each element is a value of its own, so the size limit of VARIANT holds for a record and
    not for the line.
    """
    kind = "struct<records:array<variant>,end:boolean>"
    return _whole_document(line, kind, lambda e: e["end"], lambda v: v["records"])


def parsed_column(df, text: Column, name: str = "_v"):
    """Add ``name`` = the VARIANT parse of ``text``, computed exactly once per row.

    The parse is produced by a one-element generator. The optimizer may copy a plain
    projected expression into every filter pushed below it, which would parse the
    payload again for each filter on a parsed field; it does not push predicates on
    generated columns below the generator, so the parse stays single.
    """
    return df.select("*", F.explode(F.array(parse_json(text))).alias(name))


def _node(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_scalar(v: Column, path: str) -> Column:
    """Text of the scalar at ``path`` of VARIANT ``v``, a number as it was sent; NULL for
    containers and null."""
    node = _node(v, path)
    # Type names of containers are OBJECT<...> and ARRAY<...>; no scalar type starts so.
    kind = F.substring(F.schema_of_variant(node), 1, 1)
    text = F.ltrim(F.try_variant_get(node, "$", "string"), F.lit(NUMBER_MARK))
    return F.when(~kind.isin("O", "A"), text)


def first_scalar(v: Column, paths: Iterable[str]) -> Column:
    """First present scalar among ``paths``, in order. An empty string is present."""
    return F.coalesce(*[json_scalar(v, p) for p in paths])


def json_fragment(v: Column, path: str) -> Column:
    """JSON text of the object or array at ``path``; NULL for scalars, null or absent."""
    text = json_text(_node(v, path))
    return F.when(F.substring(text, 1, 1).isin("{", "["), text)


def container_text(text: Column) -> Column:
    """``text`` itself when it is a valid JSON object or array, else NULL."""
    return F.when(text.rlike(_CONTAINER_START) & parse_json(text).isNotNull(), text)


def strict_integer(text: Column, type_name: str) -> Column:
    """Whole-number text (optional sign) converted to ``type_name``; NULL otherwise or on
    overflow. Fractions, exponents and padded text give NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))
