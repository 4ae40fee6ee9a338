"""Column expressions for cleaning, normalizing and concatenating text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepanel.functions import ColumnOrName, as_column

_WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# No character beyond the first two Unicode planes decomposes to ASCII.
_DECOMPOSABLE_CODE_POINTS = range(0x80, 0x20000)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip all leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name for matching by trimming and upper-casing it. Accents are preserved."""
    return F.upper(trim_whitespace(name))


@cache
def _build_ascii_folding_table() -> str:
    """Build a TSV mapping each non-ASCII character to the ASCII part of its NFKD form, skipping those with none."""
    mappings = (
        (
            character,
            unicodedata.normalize("NFKD", character).encode("ascii", "ignore").decode(),
        )
        for character in map(chr, _DECOMPOSABLE_CODE_POINTS)
    )
    return "\n".join(
        f"{character}\t{replacement}"
        for character, replacement in mappings
        if replacement
    )


def ascii_name(name: ColumnOrName) -> Column:
    """Apply NFKD, drop non-ASCII characters, trim and upper-case: `` São José`` becomes ``SAO JOSE``."""
    name = as_column(name)
    folding_map = F.str_to_map(
        F.lit(_build_ascii_folding_table()), F.lit("\n"), F.lit("\t")
    )
    segments = F.regexp_extract_all(name, F.lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    folded = F.transform(
        segments, lambda x: F.when(F.ascii(x) < 128, x).otherwise(folding_map[x])
    )
    return name_key(
        F.when(F.octet_length(name) == F.length(name), name).otherwise(
            F.array_join(folded, "")
        )
    )


def join_parts(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate parts into a key or label. Nulls become empty strings so that ``concat_ws`` does not skip them."""
    return F.concat_ws(
        separator,
        *(F.coalesce(as_column(part).cast("string"), F.lit("")) for part in parts),
    )
