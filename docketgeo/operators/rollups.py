"""Zone assignment of located points and the counts published from it.

Counting never expands the wide located table.  A filing row at a point
matched by ``k_L`` zones of layer ``L`` stands for ``prod_L max(1, k_L)``
wide rows, and each match of layer ``L`` appears in ``prod / max(1, k_L)``
of them.  Rows are therefore first reduced to one count per point and month
(map-side, so a point shared by a third of all rows costs one row per task),
then joined to the few matches of that point and summed.  The result equals
counting the wide table row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketgeo.functions.text import geography_label
from docketgeo.operators.layers import EXTRA_COLUMNS, LOCATED_LAYERS, zone_key


def zone_matches(classified: DataFrame, zones: DataFrame) -> DataFrame:
    """Matches of points with the zone attributes attached (closed test)."""
    attrs = zones.select("layer", "zkey", "name", *EXTRA_COLUMNS)
    return classified.select("lon", "lat", "layer", "id", "zkey").join(attrs, ["layer", "zkey"], "inner")


def sites(classified: DataFrame) -> DataFrame:
    """Classified points with ``zones``, which is equal for points inside, or on the border of, the same zones.

    Two 64-bit hashes stand for the zones, so a point takes a few bytes of a
    task's memory, however many zones it matches.
    """
    return classified.groupBy("lon", "lat").agg(F.bit_xor(F.xxhash64("zkey", "interior")).alias("a"),
                                                F.bit_xor(F.xxhash64("interior", "zkey")).alias("b")).select(
        "lon", "lat", F.struct("a", "b").alias("zones"))


def _layer_is(label: str):
    return lambda z: z["layer"] == F.lit(label)


def located_wide(matches: DataFrame, specs=LOCATED_LAYERS) -> DataFrame:
    """One row per point and combination of its matches across layers.

    A point with k matches in one layer gets k rows; with none, nulls.  The
    grouping key is the point, whose group holds only its own handful of
    matches.
    """
    fields = ["layer", "id", "name", *EXTRA_COLUMNS]
    per_point = matches.groupBy("lon", "lat").agg(
        F.collect_list(F.struct(*fields)).alias("m"))
    out = per_point
    for spec in specs:
        tag = f"_z_{spec.label}"
        out = out.withColumn(tag, F.explode_outer(F.filter("m", _layer_is(spec.label))))
    cols = [F.col("lon"), F.col("lat")]
    for spec in specs:
        tag = f"_z_{spec.label}"
        if spec.name_col:
            cols.append(F.col(f"{tag}.name").alias(spec.name_col))
        for extra in spec.extras:
            cols.append(F.col(f"{tag}.{extra}").alias(extra))
        if spec.id_col:
            cols.append(F.col(f"{tag}.id").alias(spec.id_col))
    return out.select(*cols)


def keyed_matches(matches: DataFrame, specs=LOCATED_LAYERS, scope: tuple[str, ...] = ()) -> DataFrame:
    """Matches with the value that keys the layer's download (id or name)."""
    key = None
    for spec in specs:
        rule = F.when(F.col("layer") == spec.label, F.col(zone_key(spec)))
        key = rule if key is None else key.when(F.col("layer") == spec.label, F.col(zone_key(spec)))
    return matches.select(*scope, "lon", "lat", "layer", key.alias("key"))


def match_weights(matches: DataFrame, specs=LOCATED_LAYERS, scope: tuple[str, ...] = ()) -> DataFrame:
    """Per point and matched zone: its download key and multiplicity weight.

    ``scope`` names columns that keep runs apart, such as a county: a point
    then has matches of its own in each.  Only numbers are gathered per point,
    and a filter on the layer reaches the matches before they are shuffled.
    """
    point = [*scope, "lon", "lat"]
    keyed = keyed_matches(matches, specs, scope)
    layer, prod, weight = F.col("layer"), F.lit(1).cast("long"), F.lit(None)
    for spec in specs:
        prod = prod * F.greatest(F.col(f"n_{spec.label}"), F.lit(1))
    for spec in specs:
        weight = F.when(layer == spec.label, F.col("prod") / F.col(f"n_{spec.label}")).otherwise(weight)
    zones = (keyed.groupBy(*point).agg(*(F.count_if(layer == spec.label).alias(f"n_{spec.label}") for spec in specs))
             .withColumn("prod", prod))
    return keyed.join(zones, point).select(*point, "layer", "key", weight.cast("long").alias("w"))


def layer_frame(spark, specs=LOCATED_LAYERS) -> DataFrame:
    """Layer label, rank, download key and Geography label, as a small table."""
    rows = [(s.label, i, s.key_col, geography_label(s.key_col)) for i, s in enumerate(specs)]
    return spark.createDataFrame(rows, "layer string, layer_rank int, key_col string, Geography string")


def monthly_counts_all_layers(rows: DataFrame, weights: DataFrame, specs=LOCATED_LAYERS,
                              by_month: bool = True, scope: tuple[str, ...] = (),
                              places: DataFrame | None = None) -> DataFrame:
    """Located rows per layer key, year and month (or year), as published.

    ``rows`` are screened filing rows (``lon``, ``lat``, ``date``);
    ``weights`` come from :func:`match_weights` with the same ``scope``.
    ``places`` gives for each point (``lon``, ``lat``) the ``place``, another
    point, whose weights count for it.
    """
    time_cols = ["year", "month"] if by_month else ["year"]
    per_point = (rows.withColumns({"year": F.year("date"), "month": F.month("date")})
                 .groupBy(*scope, "lon", "lat", *time_cols).agg(F.count(F.lit(1)).alias("n")))
    if places is not None:
        per_point = (per_point.join(places, ["lon", "lat"]).select(*scope, "place.lon", "place.lat", *time_cols, "n")
                     .groupBy(*scope, "lon", "lat", *time_cols).agg(F.sum("n").alias("n")))
    counts = (per_point.join(weights.filter(F.col("key").isNotNull()), [*scope, "lon", "lat"])
              .groupBy(*scope, "layer", "key", *time_cols)
              .agg(F.sum(F.col("n") * F.col("w")).cast("long").alias("tot_evic")))
    labels = F.broadcast(layer_frame(rows.sparkSession, specs))
    out = counts.join(labels, "layer")
    return out.select(*scope, F.col("key").alias("NAME"), "Geography", "layer_rank",
                      *[F.col(c).cast("int") for c in time_cols], "tot_evic")


def order_download(counts: DataFrame, by_month: bool = True, scope: tuple[str, ...] = ()) -> DataFrame:
    """Layers in their fixed order, then the key as text, year and month."""
    keys = [*scope, "layer_rank", F.asc_nulls_last("NAME"), "year"] + (["month"] if by_month else [])
    cols = [*scope, "NAME", "Geography", "year"] + (["month"] if by_month else []) + ["tot_evic"]
    return counts.orderBy(*keys).select(*cols)


def monthly_distinct_cases(rows: DataFrame, matches: DataFrame, specs=LOCATED_LAYERS) -> DataFrame:
    """Distinct cases per layer key, year and month.

    Two-level distinct: rows collapse to (case, point, month) before the join
    to the matches, then to (layer, key, month, case) before the count.
    """
    keyed = keyed_matches(matches, specs)
    cases = (rows.select("case_number", "lon", "lat", F.year("date").alias("year"),
                         F.month("date").alias("month")).distinct())
    per_zone = (cases.join(keyed.filter(F.col("key").isNotNull()), ["lon", "lat"])
                .select("layer", "key", "year", "month", "case_number").distinct())
    counts = per_zone.groupBy("layer", "key", "year", "month").agg(
        F.count(F.lit(1)).alias("n_cases"))
    labels = F.broadcast(layer_frame(rows.sparkSession, specs))
    return counts.join(labels, "layer").select(
        F.col("key").alias("NAME"), "Geography", F.col("year").cast("int"),
        F.col("month").cast("int"), "n_cases")


def approx_distinct_cases(rows: DataFrame, matches: DataFrame, specs=LOCATED_LAYERS) -> DataFrame:
    """Approximate distinct cases per layer key and month.

    Theta sketches are merged partially per task.  A sketch keeps the hashes
    themselves while they fit, so counts of up to about 4,000 are exact.
    """
    keyed = keyed_matches(matches, specs)
    keys = ["layer", "key", "year", "month"]
    joined = (rows.select("case_number", "lon", "lat", F.year("date").alias("year"),
                          F.month("date").alias("month"))
              .join(keyed.filter(F.col("key").isNotNull()), ["lon", "lat"]))
    counts = joined.groupBy(*keys).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("case_number")).alias("approx_cases"))
    labels = F.broadcast(layer_frame(rows.sparkSession, specs))
    return counts.join(labels, "layer").select(
        F.col("key").alias("NAME"), "Geography", F.col("year").cast("int"),
        F.col("month").cast("int"), F.col("approx_cases").cast("long"))


def unmatched_by_layer(rows: DataFrame, matches: DataFrame, specs=LOCATED_LAYERS) -> DataFrame:
    """Per layer, wide located rows and those with a null key in that layer.

    A filing row at a point stands for ``prod`` wide rows.  In a layer where
    the point has no match all of them are null; where it has ``k`` matches,
    each match stands for ``prod / k`` of them, null when the zone's key is.
    """
    per_point = rows.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n"))
    keyed = keyed_matches(matches, specs)
    per_layer = keyed.groupBy("lon", "lat", "layer").agg(
        F.count(F.lit(1)).alias("k"), F.count_if(F.col("key").isNull()).alias("k_null"))
    profile = per_layer.groupBy("lon", "lat").agg(
        F.aggregate(F.collect_list("k"), F.lit(1).cast("long"), lambda a, k: a * k).alias("prod"),
        F.map_from_entries(F.collect_list(F.struct("layer", F.struct("k", "k_null")))).alias("by_layer"))
    joined = per_point.join(profile, ["lon", "lat"])  # only points inside the study area have matches
    wide = F.col("n") * F.col("prod")

    def nulls(label: str):
        hit = F.col("by_layer")[label]
        return F.when(hit.isNull(), wide).otherwise(wide / hit["k"] * hit["k_null"]).cast("long")

    per = joined.select(F.explode(F.array(*[
        F.struct(F.lit(s.label).alias("layer"), wide.cast("long").alias("nr"), nulls(s.label).alias("nn"))
        for s in specs])).alias("r"))
    agg = per.groupBy(F.col("r.layer").alias("layer")).agg(
        F.sum("r.nr").alias("n_rows"), F.sum("r.nn").alias("n_null"))
    labels = F.broadcast(layer_frame(rows.sparkSession, specs))
    return labels.join(agg, "layer", "left").select(
        "Geography", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"))


def preview(wide: DataFrame, n: int, specs=LOCATED_LAYERS) -> DataFrame:
    """The first ``n`` located rows in a fixed order: a top-n report that
    keeps ``n`` rows per task and merges them."""
    keys = [F.asc_nulls_last(c) for c in ("date", "case_number", "lat", "lon")]
    keys += [F.asc_nulls_last(s.id_col) for s in specs if s.id_col]
    return wide.orderBy(*keys).limit(n)


def multi_matches(points: DataFrame, matches: DataFrame, specs=LOCATED_LAYERS) -> DataFrame:
    """Per layer: point rows, those with no zone and those with several.

    Points are the rows of ``points`` whose location lies inside the study
    area (it has matches); the zones of every layer are counted once per
    location, in one pass, and weighted by the number of rows there.
    """
    per_point = points.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n"))
    zones = matches.groupBy("lon", "lat").agg(*(F.count_if(F.col("layer") == s.label).alias(s.label) for s in specs))
    rows = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0)).cast("long")
    totals = per_point.join(zones, ["lon", "lat"]).agg(F.array(*(
        F.struct(F.lit(s.label).alias("layer"), rows(F.lit(True)).alias("n_points"),
                 rows(F.col(s.label) == 0).alias("n_none"), rows(F.col(s.label) >= 2).alias("n_multi"))
        for s in specs)).alias("layers"))
    return totals.select(F.inline("layers"))
