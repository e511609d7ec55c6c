"""Spatial joins: radius counts, nearest neighbours and k-nearest donors.

A bare distance predicate between two frames is a nested-loop join. Here
points become 3-D unit vectors; space is cut into cubes whose side is the
chord of the search radius, so every point within the radius lies in one
of the 27 cubes around a query. The join is an equi-join on cube
coordinates followed by an exact haversine filter. This is exact near the
poles and across the antimeridian.

Skew: one zip code can hold a large share of customers at one coordinate.
Both sides are therefore reduced to distinct coordinates first (a count,
or the k smallest keys per coordinate, found with a salted two-level
top-k), so a hot coordinate becomes one row rather than a hot join key.

Radius counts add up whole cubes inside the radius and open only those that
its edge cuts, so a dense city costs no more than a village.

Nearest-neighbour searches expand the radius geometrically; a query is
finished once its k-th candidate lies inside the searched radius, which
guarantees no closer point was missed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import EARTH_RADIUS_KM, haversine_km, unit_vector
from churnscope.operators.views import bounded_broadcast, join_exploded
from churnscope.session import cut_lineage

OFFSETS = [-1, 0, 1]
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
SALT_BUCKETS = 64
#: Cubes of at most this many places are compared place by place; others are halved, this often at most.
FEW_PLACES, DEEPEST = 64, 20
#: Tables of places grow with the customers: larger ones are joined by shuffling and never pass through the driver.
BROADCAST_PLACES = 100_000


def chord(radius_km: float) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance."""
    return 2 * math.sin(min(radius_km, HALF_CIRCUMFERENCE_KM) / (2 * EARTH_RADIUS_KM))


def _with_cells(df: DataFrame, lat: str, lon: str, side: float) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumns({
        "_cx": F.floor(x / side).cast("long"),
        "_cy": F.floor(y / side).cast("long"),
        "_cz": F.floor(z / side).cast("long"),
    })


def _probe_cells(df: DataFrame) -> DataFrame:
    """Each query row repeated for the 27 cubes around its own."""
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a in OFFSETS for b in OFFSETS for c in OFFSETS])
    return df.withColumn("_o", F.explode(offsets)).withColumns({
        "_cx": F.col("_cx") + F.col("_o.dx"), "_cy": F.col("_cy") + F.col("_o.dy"),
        "_cz": F.col("_cz") + F.col("_o.dz")}).drop("_o")


def pairs_within(queries: DataFrame, points: DataFrame, radius_km: float,
                 q_lat: str = "q_lat", q_lon: str = "q_lon", p_lat: str = "p_lat", p_lon: str = "p_lon") -> DataFrame:
    """All (query, point) row pairs at haversine distance <= ``radius_km``,
    with ``distance_km``. Inputs should be reduced to distinct coordinates."""
    side = chord(radius_km)
    q = _probe_cells(_with_cells(queries, q_lat, q_lon, side))
    p = _with_cells(points, p_lat, p_lon, side)
    joined = join_exploded(q, p, ["_cx", "_cy", "_cz"], BROADCAST_PLACES).drop("_cx", "_cy", "_cz")
    dist = haversine_km(F.col(q_lat), F.col(q_lon), F.col(p_lat), F.col(p_lon))
    return joined.withColumn("distance_km", dist).filter(F.col("distance_km") <= F.lit(radius_km))


def _in_radii(df: DataFrame, lat: str, lon: str, prefix: str, radius_km: float) -> DataFrame:
    """``df`` with its 3-D position in units of the radius."""
    return df.withColumns({f"{prefix}{axis}": value / chord(radius_km)
                           for axis, value in zip("xyz", unit_vector(F.col(lat), F.col(lon)))})


def _cells(prefix: str, level: int) -> list[Column]:
    """The cube of a position: its side is the radius, halved ``level`` times."""
    return [F.floor(F.col(f"{prefix}{axis}") * 2.0 ** level).cast("long").alias(f"_c{axis}") for axis in "xyz"]


def _sum_within(coords: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """(q_lat, q_lon, _c): the sum of ``_n`` over the places within the radius of each coordinate.

    Cubes that lie wholly within the radius count by their totals. Of those cut by its edge,
    cubes of few places are compared place by place, the others opened into
    eight smaller ones. Work per coordinate thus stays bounded however dense the places are.
    """
    places = cut_lineage(_in_radii(places, "p_lat", "p_lon", "_p", radius_km))
    cube, query = ["_cx", "_cy", "_cz"], ["q_lat", "q_lon"]
    asked = _in_radii(coords, *query, "_q", radius_km)
    open_cubes, sums = _probe_cells(asked.select("*", *_cells("_q", 0))), []
    for level in range(DEEPEST + 1):
        totals = places.groupBy(*_cells("_p", level)).agg(F.sum("_n").alias("_total"), F.count(F.lit(1)).alias("_places"))
        side = 0.5 ** level
        near, far = F.lit(0.0), F.lit(0.0)
        for axis in "xyz":
            below = F.col(f"_c{axis}") * side - F.col(f"_q{axis}")
            near += F.greatest(below, -below - side, F.lit(0.0)) ** 2
            far += F.greatest(F.abs(below), F.abs(below + side)) ** 2
        # The margins are far wider than rounding errors; cubes between them are looked into.
        found = join_exploded(open_cubes, totals, cube, BROADCAST_PLACES).where(near <= 1 + 1e-9).withColumn(
            "_inside", far <= 1 - 1e-9)
        crowded = ~F.col("_inside") & (F.col("_places") > FEW_PLACES)
        deeper = level < DEEPEST and not totals.where(F.col("_places") > FEW_PLACES).isEmpty()
        if deeper:
            found = cut_lineage(found)
            deeper = not found.where(crowded).isEmpty()
        sums.append(found.where("_inside").select(*query, F.col("_total").alias("_c")))
        compared = found.where(~F.col("_inside") & ~crowded if deeper else ~F.col("_inside"))
        distance = haversine_km(*[F.col(c) for c in (*query, "p_lat", "p_lon")])
        held = places.select("p_lat", "p_lon", "_n", *_cells("_p", level))
        sums.append(join_exploded(compared.select(*query, *cube), held, cube, BROADCAST_PLACES)
                    .where(distance <= radius_km).select(*query, F.col("_n").alias("_c")))
        if not deeper:
            break
        half = [F.explode(F.array(F.col(c) * 2, F.col(c) * 2 + 1)).alias(c) for c in cube]
        open_cubes = found.where(crowded).drop("_total", "_places", "_inside")
        for c, halves in zip(cube, half):
            open_cubes = open_cubes.select(*[x for x in open_cubes.columns if x != c], halves)
    return reduce(DataFrame.unionByName, sums).groupBy(*query).agg(F.sum("_c").alias("_c"))


def count_within(queries: DataFrame, lat: str, lon: str, points: DataFrame, radius_km: float,
                 name: str = "neighbors") -> DataFrame:
    """Adds ``name``: points of ``points`` within ``radius_km`` of each query
    row (boundary included, the row itself and equal coordinates counted).
    Rows without both coordinates get null."""
    ref = points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).groupBy(
        F.col(lat).alias("p_lat"), F.col(lon).alias("p_lon")).agg(F.count(F.lit(1)).alias("_n"))
    # Written once: the search reads them again and again, and what makes the queries may be long.
    coords = cut_lineage(queries.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(lat).alias("q_lat"), F.col(lon).alias("q_lon")).distinct())
    counts = _sum_within(coords, ref, radius_km)
    # One coordinate can hold a large share of the rows, so the counts (at
    # most one row per distinct coordinate) are broadcast when that bound is
    # small enough, instead of shuffling every row on the coordinate.
    counts = bounded_broadcast(counts, BROADCAST_PLACES, upper_bound=coords)
    out = queries.join(counts, (F.col(lat) == F.col("q_lat")) & (F.col(lon) == F.col("q_lon")), "left")
    value = F.when(F.col(lat).isNull() | F.col(lon).isNull(), F.lit(None)).otherwise(F.coalesce("_c", F.lit(0)))
    return out.withColumn(name, value.cast("long")).drop("q_lat", "q_lon", "_c")


def smallest_keys(df: DataFrame, group_cols: list[str], key: str, k: int, payload: list[str] = (),
                  salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """The ``k`` rows with the smallest ``key`` per group, skew-safe.

    A first window runs per (group, salt) where the salt is a hash of the
    key, so a hot group is split over ``salt_buckets`` tasks; the second
    window sees at most k x salt_buckets rows per group.
    """
    cols = [*group_cols, key, *payload]
    salted = df.select(*cols).withColumn("_salt", F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(key)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(key)
    return stage1.withColumn("_rank", F.row_number().over(w2)).filter(F.col("_rank") <= k)


def uncrowded_radius(places: DataFrame, lat: str, lon: str, radius_km: float, least_km: float = 0.001) -> float:
    """``radius_km``, or less where a cube of that side would hold more than ``FEW_PLACES`` places."""
    while radius_km > least_km:
        cubes = _with_cells(places, lat, lon, chord(radius_km)).groupBy("_cx", "_cy", "_cz").count()
        most = cubes.agg(F.max("count")).first()[0] or 0
        if most <= FEW_PLACES:
            break
        # Places lie on a surface: half the side holds about a quarter of them.
        radius_km = max(least_km, radius_km * min(0.5, math.sqrt(FEW_PLACES / most)))
    return radius_km


def nearest_other(points: DataFrame, key: str, lat: str, lon: str, candidates: DataFrame | None = None,
                  start_km: float = 1.0, growth: float = 4.0) -> DataFrame:
    """Nearest other point for each row of ``points``: (key, neighbor_id,
    distance_km), ties broken by the smallest key; null when none exists.

    The search begins at ``start_km``, or nearer where places lie densely, so
    that a point is compared with a few others only, however many there are.

    ``candidates`` (default: ``points``) holds the points that may be
    chosen. Rows sharing a coordinate are at distance 0.
    """
    same = candidates is None
    # The point sets are materialised once; the search rounds reread them.
    pts = cut_lineage(points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(key, lat, lon))
    cand = pts if same else cut_lineage(
        candidates.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(key, lat, lon))
    # Two smallest keys per candidate coordinate cover "another point here".
    two = smallest_keys(cand, [lat, lon], key, 2)
    per_coord = two.groupBy(lat, lon).agg(
        F.min(F.when(F.col("_rank") == 1, F.col(key))).alias("_id1"),
        F.min(F.when(F.col("_rank") == 2, F.col(key))).alias("_id2"))
    here = pts.join(per_coord, [lat, lon], "left").select(
        key, lat, lon,
        F.when(F.col("_id1").isNotNull() & (F.col("_id1") != F.col(key)), F.col("_id1"))
        .otherwise(F.col("_id2")).alias("_here"))
    resolved_here = here.filter(F.col("_here").isNotNull()).select(
        key, F.col("_here").alias("neighbor_id"), F.lit(0.0).alias("distance_km"))
    pending = here.filter(F.col("_here").isNull()).select(key, lat, lon)
    coords = pending.select(F.col(lat).alias("q_lat"), F.col(lon).alias("q_lon")).distinct()
    targets = cut_lineage(per_coord.select(F.col(lat).alias("p_lat"), F.col(lon).alias("p_lon"), "_id1"))
    found = None
    radius = uncrowded_radius(targets, "p_lat", "p_lon", start_km)
    while True:
        coords = cut_lineage(coords)
        if coords.isEmpty():
            break
        last = radius >= HALF_CIRCUMFERENCE_KM
        near = pairs_within(coords, targets, radius).filter(
            (F.col("q_lat") != F.col("p_lat")) | (F.col("q_lon") != F.col("p_lon")))
        best = near.groupBy("q_lat", "q_lon").agg(F.min(F.struct("distance_km", "_id1")).alias("_b")).select(
            "q_lat", "q_lon", F.col("_b.distance_km").alias("distance_km"), F.col("_b._id1").alias("neighbor_id"))
        best = cut_lineage(best)
        found = best if found is None else found.unionByName(best)
        coords = coords.join(best, ["q_lat", "q_lon"], "left_anti")
        if last:
            break
        radius = min(radius * growth, HALF_CIRCUMFERENCE_KM)
    far = pending.select(key, lat, lon)
    if found is not None:
        far = far.join(found, (F.col(lat) == F.col("q_lat")) & (F.col(lon) == F.col("q_lon")), "left")
    else:
        far = far.withColumns({"neighbor_id": F.lit(None).cast("string"), "distance_km": F.lit(None).cast("double")})
    far = far.select(key, "neighbor_id", "distance_km")
    return resolved_here.unionByName(far)


def knn_donors(queries: DataFrame, donors: DataFrame, key: str, dims: list[str], k: int, scale: float,
               start: float, max_span: float) -> DataFrame:
    """The ``k`` donors nearest to each query by ``scale`` x euclidean distance
    over ``dims`` (1 or 2 plain coordinates), ties by donor key.

    Returns (query key, donor key, value, distance). Donors are reduced to
    the k smallest keys per distinct coordinate, then searched on a grid
    with a radius that grows until each query has k donors inside it.
    """
    d = len(dims)
    reduced = cut_lineage(smallest_keys(donors, dims, key, k, payload=["_value"]).drop("_rank"))
    reduced = reduced.select(F.col(key).alias("_donor"), "_value", *[F.col(c).alias(f"_d_{c}") for c in dims])
    pending = queries.select(F.col(key).alias("_query"), *[F.col(c).alias(f"_q_{c}") for c in dims])
    # Queries outside the donors' box are placed at its edge: no donor is further from there in any dimension.
    box = reduced.agg(*[f(f"_d_{c}") for c in dims for f in (F.min, F.max)]).first()
    edges = {c: (box[2 * i], box[2 * i + 1]) for i, c in enumerate(dims)}
    if box[0] is not None:
        max_span = max(max_span, start, *[1.001 * scale * (high - low) for low, high in edges.values()])
    results = None
    radius = start
    while True:
        pending = cut_lineage(pending)
        if pending.isEmpty():
            break
        last = radius >= max_span
        side = radius / scale
        q = pending.withColumns({
            f"_c{i}": F.floor(F.least(F.greatest(F.col(f"_q_{c}"), F.lit(edges[c][0])), F.lit(edges[c][1])) / side)
            .cast("long") for i, c in enumerate(dims)})
        offs = [[o] for o in OFFSETS] if d == 1 else [[a, b] for a in OFFSETS for b in OFFSETS]
        q = q.withColumn("_o", F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offs])))
        q = q.withColumns({f"_c{i}": F.col(f"_c{i}") + F.col("_o")[i] for i in range(d)}).drop("_o")
        p = reduced.withColumns({f"_c{i}": F.floor(F.col(f"_d_{c}") / side).cast("long") for i, c in enumerate(dims)})
        cells = [f"_c{i}" for i in range(d)]
        joined = join_exploded(q, p, cells, BROADCAST_PLACES).drop(*cells)
        sq = sum((F.col(f"_q_{c}") - F.col(f"_d_{c}")) ** 2 for c in dims)
        joined = joined.withColumn("_dist", F.lit(scale) * F.sqrt(sq))
        if not last:
            joined = joined.filter(F.col("_dist") <= F.lit(radius))
        w = Window.partitionBy("_query").orderBy("_dist", "_donor")
        top = joined.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
        counts = top.groupBy("_query").agg(F.count(F.lit(1)).alias("_n"))
        done_ids = counts.filter(F.col("_n") >= k) if not last else counts
        done = top.join(done_ids.select("_query"), "_query", "left_semi").select("_query", "_donor", "_value", "_dist")
        done = cut_lineage(done)
        results = done if results is None else results.unionByName(done)
        pending = pending.join(done.select("_query").distinct(), "_query", "left_anti")
        if last:
            break
        radius = min(radius * 4, max_span)
    if results is None:
        spark = queries.sparkSession
        return spark.createDataFrame([], "_query string, _donor string, _value double, _dist double")
    return results


def weighted_donor_mean(donors: DataFrame) -> DataFrame:
    """1/distance-weighted mean of donor values per query; donors at distance
    0, when present, share all the weight equally."""
    has_zero = F.max((F.col("_dist") == 0).cast("int")).over(Window.partitionBy("_query"))
    d = donors.withColumn("_zero", has_zero)
    weight = F.when(F.col("_zero") == 1, (F.col("_dist") == 0).cast("double")).otherwise(1.0 / F.col("_dist"))
    return d.withColumn("_w", weight).groupBy("_query").agg(
        (F.sum(F.col("_w") * F.col("_value")) / F.sum("_w")).alias("_estimate"))


def knn_impute(train: DataFrame, rows: DataFrame, key: str, coords: list[str], target: str, k: int = 5,
               start: float = 0.05) -> DataFrame:
    """Fills missing ``target`` from the ``k`` nearest training donors.

    Columns ``coords`` and ``target`` are z-scored with training mean and
    population std. The distance between two rows uses the coordinates both
    hold: sqrt(sum of squared differences x (len(coords)+1) / shared). Each
    pattern of shared coordinates is searched on its own grid and the
    candidates are merged, so the k nearest are exact. Rows with no shared
    coordinate get the training mean. Returns (key, ``<target>_filled``).
    """
    cols = [*coords, target]
    stats = train.agg(*[x for c in cols for x in (F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                                                   F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"),
                                                   F.min(F.col(c).cast("double")).alias(f"lo_{c}"),
                                                   F.max(F.col(c).cast("double")).alias(f"hi_{c}"))]).first()
    mean = {c: stats[f"m_{c}"] or 0.0 for c in cols}
    std = {c: stats[f"s_{c}"] or 1.0 for c in cols}
    span = {c: ((stats[f"hi_{c}"] or 0.0) - (stats[f"lo_{c}"] or 0.0)) / std[c] for c in coords}

    def z(df):
        return df.withColumns({f"z_{c}": (F.col(c).cast("double") - F.lit(mean[c])) / F.lit(std[c]) for c in coords})

    total = len(cols)
    donors = cut_lineage(z(train.filter(F.col(target).isNotNull())).withColumn("_value", F.col(target).cast("double")))
    queries = cut_lineage(z(rows.filter(F.col(target).isNull())))
    has = {c: F.col(f"z_{c}").isNotNull() for c in coords}
    found = []
    for q_cols in _patterns(coords):
        q_mask = _mask(has, coords, q_cols)
        q = queries.filter(q_mask)
        for shared in _patterns(coords):
            if not set(shared) <= set(q_cols):
                continue
            # Donors sharing exactly ``shared`` with this query pattern.
            d_cond = F.lit(True)
            for c in coords:
                if c in shared:
                    d_cond = d_cond & has[c]
                elif c in q_cols:
                    d_cond = d_cond & ~has[c]
            d = donors.filter(d_cond).select(key, "_value", *[F.col(f"z_{c}").alias(c) for c in shared])
            qq = q.select(key, *[F.col(f"z_{c}").alias(c) for c in shared])
            scale = math.sqrt(total / len(shared))
            max_span = scale * math.sqrt(sum(span[c] ** 2 for c in shared)) + 1e-9
            found.append(knn_donors(qq, d, key, list(shared), k, scale, min(start, max_span), max_span))
    estimates = None
    if found:
        allc = found[0]
        for f in found[1:]:
            allc = allc.unionByName(f)
        w = Window.partitionBy("_query").orderBy("_dist", "_donor")
        top = allc.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
        estimates = weighted_donor_mean(top)
    out = rows.select(key, target)
    if estimates is not None:
        out = out.join(estimates, F.col(key) == F.col("_query"), "left").drop("_query")
    else:
        out = out.withColumn("_estimate", F.lit(None).cast("double"))
    filled = F.coalesce(F.col(target).cast("double"), F.col("_estimate"), F.lit(mean[target]))
    return out.select(key, filled.alias(f"{target}_filled"))


def _patterns(coords: list[str]) -> list[tuple[str, ...]]:
    """Non-empty subsets of ``coords``, largest first."""
    from itertools import combinations

    return [s for n in range(len(coords), 0, -1) for s in combinations(coords, n)]


def _mask(has: dict, coords: list[str], present: tuple[str, ...]):
    cond = F.lit(True)
    for c in coords:
        cond = cond & (has[c] if c in present else ~has[c])
    return cond
