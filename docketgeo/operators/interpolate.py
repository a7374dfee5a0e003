"""Area-weighted interpolation of tract estimates onto custom zones.

Overlap areas are computed without clipping polygons.  With shells
counter-clockwise and holes clockwise, the indicator of a polygon along a
vertical line is a signed count of the edges above the point, so

    area(A n B) = sum over edge pairs (e of A, f of B) of
                  sign(dx_e) * sign(dx_f) * integral of min(y_e(x), y_f(x)) dx

over the x-range the two edges share.  Each term is a closed-form integral
of the lower of two lines.  Edges are cut into x strips so that only edges
of the same strip are paired; edges far apart vertically still contribute,
which is why strips are never split in y.  A constant shift of y cancels
over closed rings and is used to keep the products small.

Everything is in Lambert cylindrical equal-area coordinates on the sphere,
so weights are ratios of spherical areas up to straight edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketgeo.config import APPORTIONED
from docketgeo.functions import geometry as G
from docketgeo.operators.census import rent_burdened, ratio
from docketgeo.session import checked_broadcast


def projected_edges(zones_deg: DataFrame, key: str) -> DataFrame:
    """Non-vertical edges in equal-area metres with their direction sign."""
    g = G.map_vertices(F.col("geometry"), G.equal_area)
    e = zones_deg.select(*[F.col(c) for c in key.split(",")],
                         F.explode(G.edges(g)).alias("e"))
    return (e.select(*key.split(","), F.col("e.x1").alias("x1"), F.col("e.y1").alias("y1"),
                     F.col("e.x2").alias("x2"), F.col("e.y2").alias("y2"))
            .filter(F.col("x1") != F.col("x2"))
            .withColumn("s", F.signum(F.col("x2") - F.col("x1"))))


def _strips(df: DataFrame, strip: float) -> DataFrame:
    lo = F.floor(F.least("x1", "x2") / F.lit(strip)).cast("long")
    hi = F.floor(F.greatest("x1", "x2") / F.lit(strip)).cast("long")
    return df.withColumn("strip", F.explode(F.sequence(lo, hi)))


def _line_at(x: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return y1 + (x - x1) * (y2 - y1) / (x2 - x1)


def lower_envelope_integral(a: Column, b: Column, ea: Column, eb: Column,
                            fa: Column, fb: Column) -> Column:
    """Integral over [a, b] of the lower of two lines given by their ends."""
    da = ea - fa
    db = eb - fb
    same_side = (da * db) >= 0
    lower_e = (da <= 0) & (db <= 0)
    t = da / (da - db)
    xc = a + t * (b - a)
    yc = ea + t * (eb - ea)
    split = ((xc - a) * (F.least(ea, fa) + yc) + (b - xc) * (yc + F.least(eb, fb))) / F.lit(2.0)
    return (F.when(same_side & lower_e, (b - a) * (ea + eb) / F.lit(2.0))
            .when(same_side, (b - a) * (fa + fb) / F.lit(2.0))
            .otherwise(split))


def bbox_pairs(sources: DataFrame, targets: DataFrame, cell: float) -> DataFrame:
    """Source and target zones whose bounding boxes overlap, found by a join
    on the grid cells the boxes cover and deduplicated."""
    def cells(df: DataFrame, tag: str, keys: list[str]) -> DataFrame:
        return (df.select(*keys,
                          F.explode(F.sequence(G.cell_of(F.col("xmin"), cell),
                                               G.cell_of(F.col("xmax"), cell))).alias("cx"),
                          G.cell_of(F.col("ymin"), cell).alias("c0"),
                          G.cell_of(F.col("ymax"), cell).alias("c1"),
                          *[F.col(c).alias(f"{tag}_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
                .withColumn("cy", F.explode(F.sequence("c0", "c1"))).drop("c0", "c1"))
    s = cells(sources.withColumnRenamed("id", "tract_id"), "s", ["tract_id"])
    t = cells(targets.withColumnRenamed("id", "target_id"), "t", ["layer", "target_id"])
    overlap = ((F.col("s_xmin") <= F.col("t_xmax")) & (F.col("t_xmin") <= F.col("s_xmax"))
               & (F.col("s_ymin") <= F.col("t_ymax")) & (F.col("t_ymin") <= F.col("s_ymax")))
    return (s.join(t, ["cx", "cy"]).filter(overlap)
            .select("tract_id", "layer", "target_id").distinct())


def area_weights(tracts_deg: DataFrame, targets_deg: DataFrame, cell: float, strip: float,
                 min_weight: float, max_broadcast_bytes: int) -> DataFrame:
    """Share of each tract's area lying in each target zone.

    ``tracts_deg`` has ``id, geometry, xmin..ymax`` in degrees; targets also
    carry ``layer``.  Weights are not renormalised; pairs that only touch
    (weight below ``min_weight``) give no row.  A feature that comes twice
    with one geometry counts once; different geometries under one id add up.
    """
    tracts_deg = tracts_deg.dropDuplicates(["id", "geometry"])
    targets_deg = targets_deg.dropDuplicates(["layer", "id", "geometry"])
    pairs = bbox_pairs(tracts_deg, targets_deg, cell)
    se = _strips(projected_edges(tracts_deg.withColumnRenamed("id", "tract_id"), "tract_id"), strip)
    te = _strips(projected_edges(targets_deg.withColumnRenamed("id", "target_id"),
                                 "layer,target_id"), strip)
    te = te.select("layer", "target_id", "strip", *[F.col(c).alias(f"t{c}") for c in
                                                    ("x1", "y1", "x2", "y2", "s")])
    # Shift y by the tract's southern bound; it cancels over closed rings.
    y0 = tracts_deg.groupBy(F.col("id").alias("tract_id")).agg(
        F.min(G.equal_area(G.vertex(F.col("xmin"), F.col("ymin")))["y"]).alias("y0"))
    paired = (se.join(checked_broadcast(pairs, max_broadcast_bytes), "tract_id")
              .join(te, ["layer", "target_id", "strip"])
              .join(y0, "tract_id"))
    lo = F.greatest(F.least("x1", "x2"), F.least("tx1", "tx2"), F.col("strip") * F.lit(strip))
    hi = F.least(F.greatest("x1", "x2"), F.greatest("tx1", "tx2"), (F.col("strip") + 1) * F.lit(strip))
    a, b = F.col("a"), F.col("b")
    ea = _line_at(a, F.col("x1"), F.col("y1") - F.col("y0"), F.col("x2"), F.col("y2") - F.col("y0"))
    eb = _line_at(b, F.col("x1"), F.col("y1") - F.col("y0"), F.col("x2"), F.col("y2") - F.col("y0"))
    fa = _line_at(a, F.col("tx1"), F.col("ty1") - F.col("y0"), F.col("tx2"), F.col("ty2") - F.col("y0"))
    fb = _line_at(b, F.col("tx1"), F.col("ty1") - F.col("y0"), F.col("tx2"), F.col("ty2") - F.col("y0"))
    terms = (paired.withColumns({"a": lo, "b": hi}).filter(F.col("a") < F.col("b"))
             .select("tract_id", "layer", "target_id",
                     (F.col("s") * F.col("ts") * lower_envelope_integral(a, b, ea, eb, fa, fb))
                     .alias("term")))
    overlap = terms.groupBy("layer", "target_id", "tract_id").agg(F.sum("term").alias("overlap"))
    tract_area = tracts_deg.groupBy(F.col("id").alias("tract_id")).agg(
        F.sum(G.area_m2(F.col("geometry"))).alias("tract_area"))
    return (overlap.join(tract_area, "tract_id")
            .select("layer", "target_id", "tract_id",
                    (F.col("overlap") / F.col("tract_area")).alias("weight"))
            .filter(F.col("weight") > F.lit(min_weight)))


def apportion(weights: DataFrame, tract_wide: DataFrame) -> DataFrame:
    """Tract count estimates split by weight, rounded to 4 decimals per piece
    (halves to even); tracts without estimates give no row.  The medians
    travel along unweighted for the means."""
    est = tract_wide.select(F.col("geoid").alias("tract_id"),
                            *[F.col(f"{a}E").alias(a) for a in APPORTIONED if a != "rcb"],
                            rent_burdened().alias("rcb"),
                            F.col("med_rentE").alias("med_rent"), F.col("med_valE").alias("med_val"),
                            F.col("med_incE").alias("med_inc"))
    joined = weights.join(est, "tract_id")
    return joined.select(
        "layer", "target_id", "tract_id", "weight",
        *[F.bround(F.col("weight") * F.col(a), 4).alias(a) for a in APPORTIONED],
        "med_rent", "med_val", "med_inc", F.col("as_pop").alias("as_pop_whole"))


def strict_sum(c: str) -> Column:
    """Sum that is null as soon as one piece is null."""
    return F.when(F.count_if(F.col(c).isNull()) > 0, F.lit(None).cast("double")).otherwise(
        F.sum(c).cast("double"))


def finite(c: Column) -> Column:
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def interpolate(pieces: DataFrame, compat: bool = False) -> DataFrame:
    """Indicators per target zone from its apportioned pieces.

    With ``compat`` the rent-burden share is the weighted Asian population
    divided by 100 and the Asian share sums whole-tract counts, as in the
    original publication.
    """
    sums = {a: strict_sum(a).alias(f"W_{a}") for a in APPORTIONED}
    agg = pieces.groupBy("layer", "target_id").agg(
        *sums.values(),
        F.avg("med_rent").alias("mgr"), F.avg("med_val").alias("mpv"), F.avg("med_inc").alias("mhi"),
        strict_sum("as_pop_whole").alias("as_whole"))
    W = lambda a: F.col(f"W_{a}")
    pop = W("tot_pop")
    rb = W("as_pop") / F.lit(100.0) if compat else ratio(W("rcb"), W("rohh"))
    pca = ratio(F.col("as_whole"), pop) if compat else ratio(W("as_pop"), pop)
    return agg.select(
        "layer", "target_id", pop.alias("pop"),
        ratio(W("pop_bp"), pop).alias("pvr"),
        ratio(W("bp_u18"), W("pop_u18")).alias("cpr"),
        ratio(W("rohh"), W("thh")).alias("prh"),
        W("rohh").alias("rhh"),
        finite(F.col("mgr")).alias("mgr"), finite(F.col("mpv")).alias("mpv"),
        finite(F.col("mhi")).alias("mhi"),
        rb.alias("rb"), pca.alias("pca"),
        ratio(W("bl_pop"), pop).alias("pcb"),
        ratio(W("wh_pop"), pop).alias("pcw"),
        ratio(W("his_pop"), pop).alias("pch"))


def coverage(interpolated: DataFrame, tract_wide: DataFrame) -> DataFrame:
    """Per interpolated layer: zones, population received and its share of
    all tract population."""
    tract_pop = tract_wide.select(F.sum("tot_popE")).scalar()
    return (interpolated.groupBy("layer")
            .agg(F.count(F.lit(1)).alias("n_zones"),
                 F.sum(F.when(F.col("pop").isNotNull(), F.col("pop"))).alias("layer_pop"))
            .select("layer", "n_zones",
                    F.coalesce(F.col("layer_pop"), F.lit(0.0)).alias("layer_pop"),
                    tract_pop.cast("double").alias("tract_pop"),
                    ratio(F.coalesce(F.col("layer_pop"), F.lit(0.0)), tract_pop).alias("share")))
