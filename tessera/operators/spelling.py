"""Suggests catalogue keys for misspelt ones, through an index of shared signatures.

Two keys at most two edits apart share a spelling that is left when up to two characters are
deleted from each. Long keys have too many such spellings, but two edits leave one third of a long
key as it is, at most two places away. So only keys with a signature in common are compared, and
no pair within two edits is missed.

A key has about a hundred signatures, which Spark doesn't count when it estimates the size of the
index. The index is therefore always shuffled, never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.models import KEY

MOST_EDITS = 2
#: Keys up to this length are found by their deletions, longer ones by their thirds.
LONGEST_DELETED = 24


def _shorter(text: Column) -> Column:
    """All spellings of ``text`` with one character less."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.concat(text.substr(F.lit(1), k - 1), text.substr(k + 1, F.length(text))))


def _deletions(text: Column) -> Column:
    once = F.array_distinct(_shorter(text))
    return F.concat(F.array(text), once, F.flatten(F.transform(once, _shorter)))


def _third(text: Column, length: Column, k: int, shift: int = 0) -> Column:
    """The k-th third of a text of ``length`` characters, read ``shift`` places further on."""
    begin, end = F.floor(length * k / 3).cast("int"), F.floor(length * (k + 1) / 3).cast("int")
    return F.concat_ws("\0", length.cast("string"), F.lit(str(k)), text.substr(begin + 1 + shift, end - begin))


def _signatures(key: str, probe: bool) -> Column:
    """Hashed signatures of a key; with ``probe`` those to look for, otherwise those to be found by."""
    text, length, margin = F.col(key), F.length(key), 0 if probe else MOST_EDITS
    reach = range(-MOST_EDITS, MOST_EDITS + 1) if probe else (0,)
    thirds = F.array(*[_third(text, length + longer, k, shift) for k in range(3) for longer in reach for shift in reach])
    none = F.array().cast("array<string>")
    found = F.concat(
        F.when(length <= LONGEST_DELETED + margin, _deletions(text)).otherwise(none),
        F.when(length > LONGEST_DELETED - margin, thirds).otherwise(none),
    )
    return F.array_distinct(F.transform(found, lambda signature: F.xxhash64(signature)))


def suggest_keys(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``orphan_key, product_key, edits``: product keys at most two edits from a line's unknown key.

    An edit inserts, deletes or replaces one character; case and blanks count. Every such pair is
    listed once, however often the keys occur; null keys and orphans without a suggestion have no row.
    """
    known = products.where(F.col(KEY).isNotNull()).select(F.col(KEY).alias("product_key")).distinct()
    keys = lines.where(F.col(KEY).isNotNull()).select(F.col(KEY).alias("orphan_key")).distinct()
    orphans = keys.join(known, F.col("orphan_key") == F.col("product_key"), "left_anti")
    wanted = orphans.select("orphan_key", F.explode(_signatures("orphan_key", True)).alias("signature"))
    index = known.select("product_key", F.explode(_signatures("product_key", False)).alias("signature"))
    return (
        wanted.join(index.hint("merge"), "signature")
        .select("orphan_key", "product_key", F.levenshtein("orphan_key", "product_key", MOST_EDITS).alias("edits"))
        .where(F.col("edits") > 0)
        .distinct()
    )
