"""Correction of mistyped VINs by the well-formed VINs of the same data.

A VIN is well formed when it has 17 characters, all of them digits or letters other than I, O and Q.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIN_LENGTH = 17
_CHARACTERS = [c for c in string.digits + string.ascii_uppercase if c not in "IOQ"]
_USABLE = "[0-9A-HJ-NPR-Z]"
_UNUSABLE = "[^0-9A-HJ-NPR-Z]"


def _upper(text: Column) -> Column:
    """a-z as A-Z; other letters would change under Unicode rules and stay as they are."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _well_formed(text: Column) -> Column:
    return text.rlike(rf"^{_USABLE}{{{VIN_LENGTH}}}\z")


def _one_edit_away(text: Column) -> Column:
    """Every text that may be a well-formed VIN and differs from ``text`` by one character.

    A text of full length must hold exactly one unusable character, which is the one to replace. One
    character can be missing at any place, or be too many.
    """
    characters = F.array(*map(F.lit, _CHARACTERS))
    replaced = F.transform(characters, lambda c: F.regexp_replace(text, F.lit(_UNUSABLE), c))
    inserted = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(VIN_LENGTH - 1)), lambda i: F.transform(
        characters, lambda c: F.concat(F.substring(text, F.lit(1), i), c, F.substring(text, i + 1, F.lit(VIN_LENGTH))))))
    removed = F.transform(F.sequence(F.lit(1), F.lit(VIN_LENGTH + 1)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(VIN_LENGTH))))
    length = F.length(text)
    edited = F.when(length == VIN_LENGTH, replaced).when(length == VIN_LENGTH - 1, inserted).when(length == VIN_LENGTH + 1, removed)
    return F.array_distinct(F.when(text.rlike(rf"^{_USABLE}*{_UNUSABLE}?{_USABLE}*\z"), edited))


def correct_mistyped_vins(raw: DataFrame) -> DataFrame:
    """Lines of ``raw`` whose VIN is not well formed, with the well-formed VIN that was meant, if only one can be.

    Spaces around a VIN and its case don't matter. ``n_candidates`` counts the well-formed VINs of ``raw``
    one typing error away. Edits are made from the distinct mistyped VINs, which are few, and looked up
    among the distinct well-formed ones, so no two VINs are compared that aren't equal after an edit.
    """
    written = _upper(F.col("vin"))
    lines = raw.where(F.col("vin").isNotNull() & ~_well_formed(written)).select(
        "record_number", "source_file", "vin", F.trim(written).alias("read"))
    known = raw.where(_well_formed(written)).select(written.alias("candidate")).distinct()
    mistyped = lines.where(~_well_formed(F.col("read"))).select("read").distinct()
    edits = mistyped.select("read", F.explode(_one_edit_away(F.col("read"))).alias("candidate"))
    found = edits.join(known, "candidate").groupBy("read").agg(F.count("*").alias("n"), F.min("candidate").alias("first"))
    clean = _well_formed(F.col("read"))
    return lines.join(found, "read", "left").select(
        "record_number", "source_file", "vin", F.when(clean, F.lit(1)).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("n_candidates"),
        F.when(clean, F.col("read")).when(F.col("n") == 1, F.col("first")).alias("corrected_vin"))
