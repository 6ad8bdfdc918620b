"""Column expressions for VIN lookup keys and service tokens.

A VIN's lookup key (its pattern) is the upper case of characters 1-8 followed by character 10.
Character 9 is a check digit and characters 11-17 identify the single vehicle, so every vehicle
of one model and trim shares a key. Nothing is trimmed or validated: a short VIN gives a short
key, a null VIN a null key, and a leading space shifts every position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vinrich.defaults import MODEL_YEAR

KEY_LENGTH = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _expanding_characters() -> tuple[str, str, str]:
    """Characters whose full upper-case mapping has several characters (e.g. 'ß' -> 'SS').

    Returns (characters, one private-use placeholder per character, simple upper case of each).
    The simple mapping of such a character is its single-character title case when there is
    one (iota-subscript Greek letters) and the character itself otherwise.
    """
    chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF and len(chr(c).upper()) > 1]
    placeholders = [chr(0xE000 + i) for i in range(len(chars))]
    simple = [c.title() if len(c.title()) == 1 else c for c in chars]
    return "".join(chars), "".join(placeholders), "".join(simple)


_EXPANDING, _PLACEHOLDERS, _SIMPLE = _expanding_characters()


def simple_upper(text: Column | str) -> Column:
    """Upper case by Unicode simple case mapping: one character in, one character out.

    Spark's ``upper`` applies full case mapping, which can lengthen a string. The few characters
    it would expand are swapped for placeholders first and replaced by their simple upper case
    afterwards, all with built-in ``translate``. ASCII text (as many bytes as characters), where
    both mappings agree, takes plain ``upper``.
    """
    t = _col(text)
    protected = F.translate(t, _EXPANDING, _PLACEHOLDERS)
    careful = F.translate(F.upper(protected), _PLACEHOLDERS, _SIMPLE)
    return F.when(F.octet_length(t) == F.length(t), F.upper(t)).otherwise(careful)


def vin_pattern(vin: Column | str) -> Column:
    """Lookup key of a VIN: upper(chars 1-8 || char 10), counted in characters."""
    v = _col(vin)
    return simple_upper(F.concat(F.substring(v, 1, 8), F.substring(v, 10, 1)))


def is_valid_key(key: Column | str) -> Column:
    """True for keys of exactly nine characters, the only ones worth sending to the service."""
    return F.length(_col(key)) == KEY_LENGTH


def lookup_token(key: Column | str, model_year: str = MODEL_YEAR) -> Column:
    """Service token of a key: chars 1-8, '*', char 9, ',' and the model year."""
    k = _col(key)
    return F.concat(F.substring(k, 1, 8), F.lit("*"), F.substring(k, 9, 1), F.lit("," + model_year))


def key_hash_order(key: Column | str) -> Column:
    """Repeatable pseudo-random order of keys: the lower-case hex md5 of the key's UTF-8 bytes.

    Ordering candidates by hash instead of by value spreads a capped selection over the whole
    key space, so malformed or unusual keys do not crowd out the rest.
    """
    return F.md5(_col(key))


def keyed_bucket(key: Column | str, seed: int, modulus: int = 10000) -> Column:
    """Layout-independent bucket of a row key: first 8 hex digits of md5(seed:key) mod modulus."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % modulus


# Model-year codes at VIN position 10, in order: the code at index i stands for 1980 + i and
# repeats every 30 years (A = 1980 and 2010, Y = 2000 and 2030, 1 = 2001 and 2031).
YEAR_CODES = "ABCDEFGHJKLMNPRSTVWXY123456789"
YEAR_CYCLE = 30
FIRST_CODE_YEAR = 1980


def year_code_offset(vin: Column | str) -> Column:
    """Position of the VIN's year character in the code cycle (0-29), null when not a year code."""
    ch = F.upper(F.substring(_col(vin), 10, 1))
    pos = F.instr(F.lit(YEAR_CODES), ch)
    return F.when((F.length(ch) == 1) & (pos > 0), pos - 1)
