"""Tagging boundaries and questions with US states, from text, file names, cities and shapes.

Text matching is whole-word: a name matches where it is preceded by the start or
a character that is not a letter or digit, and followed by the end or such a
character. Among all matches the longest name wins, ties by gazetteer order.
All matches are found with one precompiled regular expression per gazetteer, so
the work per row does not grow with the gazetteer's size beyond the regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from . import gazetteer as gz

_WORD_BEFORE = r"(?<![\p{L}\p{N}])"
_WORD_AFTER = r"(?![\p{L}\p{N}])"


def _alternation(names: list[str]) -> str:
    ordered = sorted(set(names), key=lambda s: (-len(s), s))
    return "|".join(r"\Q" + n + r"\E" for n in ordered)


def _pattern(names: list[str]) -> str:
    return f"{_WORD_BEFORE}({_alternation(names)}){_WORD_AFTER}"


def longest_match(text: Column, entries: list[tuple[str, str, int]], extra: Column | None = None,
                  lookup_entries: list[tuple[str, str, int]] | None = None) -> Column:
    """State of the longest whole-word match of any entry name in ``text``.

    ``entries`` are (name, state, priority). ``extra`` is an optional array of
    further matched names (already lower case) to consider alongside; they are
    looked up in ``lookup_entries`` (default: ``entries``).
    """
    names = [n for n, _, _ in entries]
    found = F.regexp_extract_all(text, F.lit(_pattern(names)), 1)
    if extra is not None:
        found = F.concat(F.coalesce(found, F.array().cast("array<string>")), extra)
    lookup = gz.as_map_literal(lookup_entries or entries)
    scored = F.transform(
        found,
        lambda m: F.struct(
            F.length(m).alias("len"),
            (-lookup[m]["priority"]).alias("neg_priority"),
            lookup[m]["state"].alias("state"),
        ),
    )
    return F.array_max(scored)["state"]


def _upper_codes() -> list[str]:
    return [a.upper() for a, _, _ in gz.alias_entries() if len(a) == 2]


def state_from_properties(props: DataFrame) -> DataFrame:
    """State named in a boundary's property text (input: property_text rows).

    Full names and longer abbreviations match in the lower-cased text; two-letter
    codes match only where the original text has them in upper case.
    """
    entries = gz.alias_entries()
    long_entries = [e for e in entries if len(e[0]) > 2]
    codes = F.transform(
        F.regexp_extract_all(F.col("raw_text"), F.lit(_pattern(_upper_codes())), 1), lambda c: F.lower(c)
    )
    state = longest_match(F.col("text"), long_entries, extra=codes, lookup_entries=entries)
    return props.select("boundary_id", F.when(F.col("text").isNotNull(), state).alias("state"))


def filename_text(path: Column) -> Column:
    """Base name, lower-cased, every '.geojson' removed, '_' and '-' as spaces."""
    base = F.substring_index(path, "/", -1)
    return F.translate(F.replace(F.lower(base), F.lit(".geojson"), F.lit("")), "_-", "  ")


def state_from_filename(boundary_files: DataFrame) -> DataFrame:
    """State named in a boundary's file name; the document's content never matters."""
    return boundary_files.select(
        "boundary_id", longest_match(filename_text(F.col("path")), gz.alias_entries()).alias("state")
    )


def state_from_city(props: DataFrame) -> DataFrame:
    """State of the longest known city named in the property text (input: property_text rows)."""
    return props.select(
        "boundary_id",
        F.when(F.col("text").isNotNull(), longest_match(F.col("text"), gz.city_entries())).alias("state"),
    )


def detect_boundary_state(boundary_files: DataFrame) -> DataFrame:
    """State from properties, else file name, else a named city; with the method used.

    Computed row by row from the document and its path, with no join or shuffle,
    so it runs the same on a stream. Documents that are not valid JSON get NULL
    state and method.
    """
    from ..sources.boundaries import property_text

    d = property_text(boundary_files).withColumn("_ok", F.col("raw_text").isNotNull())
    entries = gz.alias_entries()
    codes = F.transform(F.regexp_extract_all(F.col("raw_text"), F.lit(_pattern(_upper_codes())), 1), lambda c: F.lower(c))
    sp = F.when(F.col("text").isNotNull(),
                longest_match(F.col("text"), [e for e in entries if len(e[0]) > 2], extra=codes, lookup_entries=entries))
    sf = longest_match(filename_text(F.col("path")), entries)
    sc = F.when(F.col("text").isNotNull(), longest_match(F.col("text"), gz.city_entries()))
    d = d.select("boundary_id", "_ok", sp.alias("_sp"), sf.alias("_sf"), sc.alias("_sc"))
    state = F.when(F.col("_ok"), F.coalesce("_sp", "_sf", "_sc"))
    method = (
        F.when(~F.col("_ok"), None)
        .when(F.col("_sp").isNotNull(), "properties")
        .when(F.col("_sf").isNotNull(), "filename")
        .when(F.col("_sc").isNotNull(), "city")
    )
    return d.select("boundary_id", state.alias("state"), method.alias("method"))


def state_from_question_text(query: Column) -> Column:
    """State named in a question: whole-word state names or DC phrases, longest wins."""
    return longest_match(F.lower(query), gz.question_state_entries())


def state_by_centroid(parsed: DataFrame) -> DataFrame:
    """First rough state box (inclusive) containing a boundary's centroid; NULL if none.

    The boxes are a fixed five-row list, applied as one CASE expression per row,
    so no join is needed.
    """
    _, cx, cy = G.area_centroid("polygons")
    d = parsed.select("boundary_id", cx.alias("cx"), cy.alias("cy"))
    return d.select("boundary_id", _state_box().alias("state"))


def _state_box() -> Column:
    """The first rough state box that holds the point (cx, cy)."""
    state = None
    for name, x0, x1, y0, y1 in gz.STATE_BOXES:
        cond = F.col("cx").between(x0, x1) & F.col("cy").between(y0, y1)
        state = F.when(cond, name) if state is None else state.when(cond, name)
    return state


def first_literal(entries: list[tuple[str, str, int]], stands) -> Column:
    """State of the first gazetteer entry for whose name ``stands(name)`` holds; no word boundaries are looked at."""
    names = ", ".join(f"named_struct('name', {gz.sql_string(n)}, 'state', {gz.sql_string(state)})" for n, state, _ in entries)
    return F.get(F.filter(F.expr(f"array({names})"), lambda e: stands(e["name"])), F.lit(0))["state"]


def detect_boundary_state_literal(boundary_files: DataFrame) -> DataFrame:
    """State of each upload by plain substring rules, with the step that found it, to compare with results made that way.

    The first name in gazetteer order decides: in the property text between spaces or right before a comma; in
    the file name anywhere, even inside a word; a city anywhere in the text; else the rough box that
    holds the shape's centroid. Documents that are not valid JSON get NULL.
    """
    from ..sources.boundaries import parse_documents, property_text_of

    d = parse_documents(boundary_files).withColumn("_text", F.lower(property_text_of(F.col("_doc"))))
    text, padded = F.col("_text"), F.concat(F.lit(" "), F.col("_text"), F.lit(" "))
    steps = {
        "properties": first_literal(gz.alias_entries(), lambda n: F.contains(padded, F.concat(F.lit(" "), n, F.lit(" ")))
                                    | F.contains(text, F.concat(n, F.lit(",")))),
        "filename": first_literal(gz.alias_entries(), lambda n: F.contains(filename_text(F.col("path")), n)),
        "city": first_literal(gz.city_entries(), lambda n: F.contains(text, n)),
    }
    _, cx, cy = G.area_centroid("polygons")
    d = d.select("boundary_id", text.isNotNull().alias("_ok"), *[c.alias(name) for name, c in steps.items()],
                 cx.alias("cx"), cy.alias("cy")).withColumn("centroid", _state_box())
    found = F.get(F.filter(F.array(*[F.struct(F.col(name).alias("state"), F.lit(name).alias("method"))
                                     for name in (*steps, "centroid")]), lambda s: s["state"].isNotNull()), F.lit(0))
    found = F.when(F.col("_ok"), found)
    return d.select("boundary_id", found["state"].alias("state"), found["method"].alias("method"))
