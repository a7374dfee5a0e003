"""String expressions for zone labels and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketgeo.config import SMALL_WORDS


def title_case(s: Column) -> Column:
    """First letter of every space-separated word upper, the rest lower."""
    return F.initcap(s)


def county_display_name(name: Column) -> Column:
    """Title case, ending in ' County' exactly once; null stays null."""
    t = title_case(name)
    return F.when(t.endswith("County"), t).otherwise(F.concat(t, F.lit(" County")))


def municipal_designation(namelsad: Column) -> Column:
    """First 'city' or 'town' anywhere in the long name, else null.

    The match is case-sensitive and not word-bounded, so 'Georgetown city'
    gives 'town'.
    """
    return F.regexp_substr(namelsad, F.lit("city|town"))


def clean_area_name(raw: Column, fixes: dict[str, str] | None = None) -> Column:
    """Title-case an area name, lower small words after the first, fix typos."""
    words = F.split(raw, " ")
    small = F.array(*[F.lit(w) for w in SMALL_WORDS])
    cased = F.transform(words, lambda w, i: F.when(
        (i > 0) & F.array_contains(small, F.lower(w)), F.lower(w)).otherwise(title_case(w)))
    out = F.array_join(cased, " ")
    for wrong, right in (fixes if fixes is not None else {"Indain": "Indian"}).items():
        out = F.replace(out, F.lit(wrong), F.lit(right))
    return F.when(raw.isNotNull(), out)


def geography_label(key: str) -> str:
    """Label of a download key: 'federal_house_id' -> 'Federal House'."""
    base = key.replace("_id", "", 1)
    base = base.replace("_", " ", 1)
    return " ".join(w[:1].upper() + w[1:].lower() for w in base.split(" "))


def drop_first(s: Column, pattern: str) -> Column:
    """Remove the first match of a regular expression, keeping the rest."""
    return F.regexp_replace(s, F.lit(f"^(.*?)(?:{pattern})"), F.lit("$1"))


def clean_census_name(geography: Column, name: Column, tract_suffix: str) -> Column:
    """Short display names: places lose their first ' city' or ' town', tracts
    their county and state suffix, zip areas the 'ZCTA5 ' prefix."""
    suffix = "\\Q" + tract_suffix + "\\E"
    return (F.when(geography == "place", drop_first(name, " city| town"))
            .when(geography == "tract", drop_first(name, suffix))
            .when(geography == "zcta", F.regexp_replace(name, F.lit("^ZCTA5 "), F.lit("")))
            .otherwise(name))


def integer_text(x: Column) -> Column:
    """A whole number stored as double, as text without a trailing '.0'."""
    return x.cast("long").cast("string")
