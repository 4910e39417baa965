"""Reproducible stratified splits: holdout, repeated resamples and tuning splits.

A split cuts the label at its 0, 25, 50, 75 and 100% quantiles (linear
interpolation, repeated cuts dropped) into right-closed strata, the lowest
closed on both ends, and draws exactly ``ceil(p * n)`` rows of each stratum
of ``n`` rows.  Rows are drawn in the order of a seeded hash of their row id,
``md5('<seed>:<salt>:<rep>:' + row_id)`` with the row id breaking ties, so
the same seed and input give the same rows on any partitioning.

Ranking a whole stratum would sort everything in at most four tasks.
Instead rows are counted per hash-prefix bucket; running totals over that
small table show which bucket straddles each quota, and only the rows of
that bucket are ranked.  The row at the quota becomes a cut-off key, and a
row is drawn exactly when its ``(hash, row_id)`` is at or below the cut-off:
a per-row comparison with literals, with no join back and no global sort.

Hashing costs far more than all the rest, and each draw reads the table several
times.  :func:`with_key_starts` therefore stores the first byte of every hash,
those of up to seven reps in one number.  A draw then counts these bytes, compares
those of all reps in a few steps, and hashes only the rows whose byte equals that
of their stratum's cut-off, about one in 256 per rep.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ratewise.functions.digests import md5_first_bytes
from ratewise.session import new_folder, stored_keys, write_table

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]

# Target rows per hash bucket when choosing the bucket prefix length, and the
# longest prefix (16^5 buckets per stratum) the bucket table may use.
BUCKET_TARGET_ROWS = 4096
MAX_BUCKET_DIGITS = 5
# Most rows one task ranks to find a cut-off; a bigger straddling bucket is
# refined by REFINE_DIGITS more hex digits of the hash per round.
RANK_LIMIT_ROWS = 1_000_000
REFINE_DIGITS = 2
HASH_DIGITS = 32
# First bytes of hashes lie side by side in a number, each with a spare bit above it; 63 bits hold seven.
FIELD_BITS = 9
FIELDS = 7

TRAIN, VALIDATION = "train", "validation"
TEST, INNER_TRAIN, INNER_TEST, DROPPED = "test", "inner_train", "inner_test", "dropped"


@dataclass(frozen=True)
class Draw:
    """A seeded stratified draw of fraction ``p`` of the rows."""

    p: float
    seed: int = 1
    salt: str = "holdout"


def stratum_of(label: Column, cuts: Sequence[float]) -> Column:
    """Index of the right-closed stratum of ``label`` between sorted distinct cuts."""
    s = F.lit(0)
    for c in cuts[1:-1]:
        s = s + (label > F.lit(float(c))).cast("int")
    return s


def _stratum_sql(label: str, cuts: Sequence[float]) -> str:
    terms = [f"CAST({label} > CAST('{float(c)!r}' AS DOUBLE) AS INT)" for c in cuts[1:-1]]
    return "(" + " + ".join(["0", *terms]) + ")"


def _key_prefix(draw: Draw, rep: int) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", draw.salt):
        raise ValueError(f"salt must be a plain word, got {draw.salt!r}")
    return f"{int(draw.seed)}:{draw.salt}:{int(rep)}:"


def _key_sql(draw: Draw, rep: int, id_col: str) -> str:
    return f"md5(concat('{_key_prefix(draw, rep)}', {id_col}))"


def start_col(draw: Draw, reps: Sequence[int]) -> str:
    """Column for the first bytes of a row's hashes in up to seven reps of a draw."""
    return "_".join(map(str, ["_start", int(draw.seed), draw.salt, *reps]))


def _in_fields(reps: Sequence[int]) -> list[Sequence[int]]:
    """Reps in parts whose first bytes fit one number."""
    return [reps[i:i + FIELDS] for i in range(0, len(reps), FIELDS)]


def with_key_starts(df: DataFrame, draws: Sequence[tuple[Draw, Sequence[int]]], id_col: str = "rating_id") -> DataFrame:
    """``df`` with the first byte of each row's hash for every rep of some draws, to be written before drawing."""
    prefixes = {start_col(draw, part): [_key_prefix(draw, rep) for rep in part] for draw, reps in draws for part in _in_fields(reps)}

    schema = StructType()
    for name in prefixes:
        schema = schema.add(name, LongType())

    # A function of the ids alone: the other columns need not be passed to Python and back.
    @F.arrow_udf(schema)
    def starts(ids: pa.Array) -> pa.Array:
        found = iter(md5_first_bytes(ids, sum(prefixes.values(), [])))
        packed = [sum(next(found).astype(np.int64) << FIELD_BITS * i for i in range(len(part))) for part in prefixes.values()]
        return pa.StructArray.from_arrays([pa.array(x) for x in packed], list(prefixes))

    return df.withColumn("_starts", starts(id_col)).select(*df.columns, "_starts.*")


def start_columns(df: DataFrame) -> list[str]:
    """The columns that :func:`with_key_starts` added."""
    return [c for c in df.columns if c.startswith("_start_")]


def _by_stratum(stratum: str, values: Mapping[int, str]) -> str:
    """SQL looking up a stratum's value in a literal array; null for strata without one."""
    return f"get(array({', '.join(values.get(s, 'NULL') for s in range(max(values) + 1))}), {stratum})"


def _bucket_digits(n_max: int) -> int:
    if n_max <= BUCKET_TARGET_ROWS:
        return 0
    return min(MAX_BUCKET_DIGITS, math.ceil(math.log(n_max / BUCKET_TARGET_ROWS, 16)))


def _tag_sql(width: int) -> str:
    return f"concat(rep, ':', stratum, ':', substring(key, 1, {width}))"


def _need_sql(buckets: Sequence[Mapping]) -> str:
    """SQL giving a row's ``need`` when it falls in one of ``buckets``, else null.

    Each bucket is looked up by its ``rep:stratum:prefix`` tag in a literal
    map, one map per prefix width: a hash probe per row and width, where a
    chain of prefix tests per bucket would cost several times more.
    """
    by_width: dict[int, list[Mapping]] = {}
    for t in buckets:
        by_width.setdefault(len(t["bucket"]), []).append(t)
    lookups = []
    for width, items in sorted(by_width.items()):
        entries = ", ".join(f"'{t['rep']}:{t['stratum']}:{t['bucket']}', {int(t['need'])}" for t in items)
        lookups.append(f"map({entries})[{_tag_sql(width)}]")
    return lookups[0] if len(lookups) == 1 else f"coalesce({', '.join(lookups)})"


def _hashed(rows: DataFrame, draw: Draw, taken: Mapping[int, str], strata: Mapping[int, str], id_col: str) -> DataFrame:
    """``rep, stratum, key, rid``: the hash of each row for every rep whose SQL condition ``taken`` holds."""
    cells = ", ".join(f"CASE WHEN {taken[r]} THEN named_struct('rep', {r}, 'stratum', {strata[r]}, 'prefix', '{_key_prefix(draw, r)}') END"
                      for r in taken)
    return (rows.selectExpr(f"explode(array({cells})) AS c", f"{id_col} AS rid")
            .where("c IS NOT NULL").selectExpr("c.rep", "c.stratum", "md5(concat(c.prefix, rid)) AS key", "rid"))


def _cut_offs(hashed: DataFrame, straddle: list[dict]) -> dict[int, dict[int, str]]:
    """Per rep and stratum, hash and id of the row at the quota, from the buckets that straddle it."""
    # A straddling bucket too big to rank in one task is refined: its rows are
    # counted again by a longer hash prefix, and the quota moves to the
    # sub-bucket that straddles it.  Each round reads only that bucket's rows.
    running = Window.partitionBy("rep", "stratum").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    while any(t["cnt"] > RANK_LIMIT_ROWS for t in straddle):
        big = [t for t in straddle if t["cnt"] > RANK_LIMIT_ROWS]
        keep = [t for t in straddle if t["cnt"] <= RANK_LIMIT_ROWS]
        width = len(big[0]["bucket"]) + REFINE_DIGITS
        if width > HASH_DIGITS:
            break
        sub = (hashed.withColumn("need", F.expr(_need_sql(big)))
               .where("need IS NOT NULL")
               .groupBy("rep", "stratum", F.substring("key", 1, width).alias("bucket"))
               .agg(F.max("need").alias("need"), F.count(F.lit(1)).alias("cnt"))
               .select("rep", "stratum", "bucket", "cnt", "need",
                       F.coalesce(F.sum("cnt").over(running), F.lit(0)).alias("before"))
               .where((F.col("before") < F.col("need"))
                      & (F.col("before") + F.col("cnt") >= F.col("need")))
               .select("rep", "stratum", "bucket", "cnt", (F.col("need") - F.col("before")).alias("need"))
               .collect())
        straddle = keep + [t.asDict() for t in sub]

    # Only the rows of straddling buckets are ranked.
    found: dict[int, dict[int, str]] = {}
    if straddle:
        ranked = (hashed.withColumn("need", F.expr(_need_sql(straddle)))
                  .where("need IS NOT NULL")
                  .withColumn("_rank", F.row_number().over(
                      Window.partitionBy("rep", "stratum").orderBy("key", "rid")))
                  .where(F.col("_rank") == F.col("need"))
                  .select("rep", "stratum", "key", "rid").collect())
        for t in ranked:
            found.setdefault(t["rep"], {})[t["stratum"]] = t["key"] + t["rid"]
    return found


def _label_cuts(df: DataFrame, reps: Sequence[int], label: str, out: str) -> tuple[dict[int, list[float]], int]:
    """Each rep's quantile cuts of the labels of rows without its bit in ``out``, and the largest number of such rows."""
    quantiles = "array(" + ", ".join(str(q) for q in QUANTILES) + ")"
    # Rows are first counted per label, which is cheaper than adding each one to every rep's percentiles.
    values = df.where(f"{label} IS NOT NULL").selectExpr(f"{label} AS x", f"{out} AS _out").groupBy("x").agg(
        *[F.expr(f"count_if(_out & {1 << i}L = 0) AS n{r}") for i, r in enumerate(reps)])
    row = values.agg(*[F.expr(f"percentile(x, {quantiles}, n{r}) AS q{r}") for r in reps],
                     *[F.expr(f"coalesce(sum(n{r}), 0) AS n{r}") for r in reps]).first()
    return {r: sorted(set(row[f"q{r}"] or [])) for r in reps}, max(row[f"n{r}"] for r in reps)


def stratified_draw(
    df: DataFrame,
    draw: Draw,
    reps: Sequence[int],
    label: str = "rating",
    id_col: str = "rating_id",
) -> dict[int, Column]:
    """For each rep, a boolean Column marking the rows of ``df`` the draw takes; see :func:`with_drawn`."""
    flags = {}
    for part, steps in _mask_steps(df, draw, reps, label, id_col, "0L"):
        done: list[str] = []
        for step in steps:
            done.append(f"({step(*done)})")
        flags |= {r: F.expr(f"{done[-1]} & {1 << i}L != 0") for i, r in enumerate(part)}
    return flags


def with_drawn(df: DataFrame, name: str, draw: Draw, reps: Sequence[int], label: str = "rating", id_col: str = "rating_id",
               out: str = "0L") -> DataFrame:
    """``df`` with a number ``name`` of one bit per rep, the lowest for the first, set where the draw takes the row.

    ``out``, SQL for such a number too, has the bits of the reps that leave a row out of the draw and its
    quantiles; by default no row is left out.  ``label`` must be non-null.  Three small jobs run here:
    quantiles and counts, bucket counts, and the ranking of the straddling buckets; they return few numbers
    per rep and stratum to the driver.  Expressions are SQL text so that Spark parses each in one call.  With
    the columns of :func:`with_key_starts` for this draw and these reps, hardly any row is hashed again.
    """
    marked, masks = df, []
    for at, (_, steps) in enumerate(_mask_steps(df, draw, reps, label, id_col, out)):
        # Each step has a column of its own: repeated in later steps, they would make the generated code too long to be compiled.
        done: list[str] = []
        for step in steps:
            marked = marked.withColumn(f"{name}_{at}_{len(done)}", F.expr(step(*done)))
            done.append(f"{name}_{at}_{len(done)}")
        masks.append(f"shiftleft({done[-1]}, {at * FIELDS})")
    return marked.selectExpr(*df.columns, f"{' | '.join(masks)} AS {name}")


def _mask_steps(df: DataFrame, draw: Draw, reps: Sequence[int], label: str, id_col: str,
                out: str) -> list[tuple[Sequence[int], list[Callable[..., str]]]]:
    """For up to seven reps at a time, functions giving SQL from that of the steps before; the last gives the mask."""
    reps = list(reps)
    cuts, n_max = _label_cuts(df, reps, label, out)
    found = []
    for at, part in enumerate(_in_fields(reps)):
        find = _mask_by_starts if start_col(draw, part) in df.columns else _mask_by_hashes
        found.append((part, find(df, draw, part, cuts, n_max, label, id_col, f"shiftright({out}, {at * FIELDS})" if at else out)))
    return found


def _mask_by_hashes(df: DataFrame, draw: Draw, reps: Sequence[int], cuts: Mapping[int, Sequence[float]], n_max: int,
                    label: str, id_col: str, out: str) -> list[Callable[..., str]]:
    """The mask of up to seven reps by hashing every row in each pass."""
    strata = {r: _stratum_sql(label, cuts[r]) for r in reps}
    eligible = {r: f"({out}) & {1 << i}L = 0" for i, r in enumerate(reps)}
    hashed = _hashed(df, draw, eligible, strata, id_col)
    # Running totals of the rows per bucket find the bucket that holds each stratum's quota.
    part = Window.partitionBy("rep", "stratum")
    running = part.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quota = F.ceil(F.lit(Decimal(str(draw.p))) * F.sum("cnt").over(part)).cast("bigint")
    straddle = (hashed.groupBy("rep", "stratum", F.substring("key", 1, _bucket_digits(n_max)).alias("bucket"))
                .agg(F.count(F.lit(1)).alias("cnt"))
                .select("rep", "stratum", "bucket", "cnt", quota.alias("quota"),
                        F.coalesce(F.sum("cnt").over(running), F.lit(0)).alias("before"))
                .where((F.col("before") < F.col("quota"))
                       & (F.col("before") + F.col("cnt") >= F.col("quota")))
                .select("rep", "stratum", "bucket", "cnt", (F.col("quota") - F.col("before")).alias("need"))
                .collect())
    found = _cut_offs(hashed, [t.asDict() for t in straddle])
    # The hash has a fixed length, so comparing ``hash || row_id`` as text orders rows by hash, then id.
    keys = {r: _by_stratum(strata[r], {s: f"'{v}'" for s, v in found[r].items()}) for r in reps if r in found}
    mask = " | ".join(["0L", *(f"if({eligible[r]} AND coalesce(concat({_key_sql(draw, r, id_col)}, {id_col}) <= {keys[r]}, false), {1 << i}L, 0L)"
                               for i, r in enumerate(reps) if r in keys)])
    return [lambda: mask]


def _count_starts(df: DataFrame, starts: str, reps: int, zone: str, zones: int, out: str) -> np.ndarray:
    """Number of rows by rep, zone of the label and first byte of the hash."""

    def count(batches):
        total = np.zeros((reps, zones * 256), np.int64)
        for batch in batches:
            first, fields, left_out = (x.to_numpy() for x in batch.columns)
            for i in range(reps):
                cells = first + (fields >> FIELD_BITS * i & 255)
                total[i] += np.bincount(cells[left_out >> i & 1 == 0], minlength=zones * 256)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

    rows = df.where(f"{zone} IS NOT NULL").selectExpr(f"256L * {zone} AS zone", starts, f"{out} AS _out")
    total = np.zeros(reps * zones * 256, np.int64)
    for cell, n in rows.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        total[cell] = n
    return total.reshape(reps, zones, 256)


def _mask_by_starts(df: DataFrame, draw: Draw, reps: Sequence[int], cuts: Mapping[int, Sequence[float]], n_max: int,
                    label: str, id_col: str, out: str) -> list[Callable[..., str]]:
    """The mask of up to seven reps with stored first bytes of their hashes."""
    # Zones lie between the cuts of all reps, so each zone belongs to one stratum of every rep.
    inner = {r: cuts[r][1:-1] for r in reps}
    edges = sorted({c for r in reps for c in inner[r]})
    zone, zones = _stratum_sql(label, [0, *edges, 0]), range(len(edges) + 1)
    strata = {r: [sum(c in inner[r] for c in edges[:z]) for z in zones] for r in reps}
    starts = start_col(draw, reps)
    counts = _count_starts(df, starts, len(reps), zone, len(zones), out)

    # In every stratum, the byte of the quota's row.
    straddle, limits = [], [0] * len(zones)
    for i, r in enumerate(reps):
        for stratum in sorted(set(strata[r])):
            inside = [z for z in zones if strata[r][z] == stratum]
            upto = counts[i, inside].sum(0).cumsum()
            quota = math.ceil(Decimal(str(draw.p)) * int(upto[-1]))
            if not quota:
                continue
            byte = int(np.searchsorted(upto, quota))
            before = int(upto[byte - 1]) if byte else 0
            straddle.append({"rep": r, "stratum": stratum, "bucket": f"{byte:02x}", "cnt": int(upto[byte]) - before, "need": quota - before})
            for z in inside:
                limits[z] |= byte << FIELD_BITS * i

    # All reps are compared in one step: with the spare bits set, subtracting the limits keeps the spare bit
    # of each byte that is at least its limit.  Subtracting one more shows which of them equal it.
    spare, ones = (sum(x << FIELD_BITS * i for i in range(len(reps))) for x in (256, 1))

    def rest(zone: str) -> str:
        return f"({starts} | {spare}L) - {_by_stratum(zone, {z: f'{x}L' for z, x in enumerate(limits)})}"

    def equal(zone: str, rest: str) -> str:
        return f"{rest} & ~({rest} - {ones}L) & {spare}L"

    at_limit = [f"& {256 << FIELD_BITS * i}L != 0" for i in range(len(reps))]
    near = df.selectExpr("*", f"{zone} AS _zone").selectExpr("*", f"{rest('_zone')} AS _rest").selectExpr(
        "*", f"{equal('_zone', '_rest')} AS _equal").where("_equal != 0")
    cut_offs = _cut_offs(_hashed(near, draw, {r: f"_equal {at_limit[i]} AND ({out}) & {1 << i}L = 0" for i, r in enumerate(reps)},
                                 {r: f"get(array({', '.join(map(str, strata[r]))}), _zone)" for r in reps}, id_col), straddle)
    # The few rows at a limit go through a list of the reps; a condition for each rep would make the generated code
    # too long to be compiled.
    listed = []
    for i, r in enumerate(reps):
        found = [cut_offs.get(r, {}).get(stratum) for stratum in strata[r]]
        keys = ", ".join("CAST(NULL AS STRING)" if key is None else f"'{key}'" for key in found)
        listed.append(f"named_struct('field', {256 << FIELD_BITS * i}L, 'bit', {1 << i}L, 'prefix', '{_key_prefix(draw, r)}', 'keys', array({keys}))")

    def mask(zone: str, rest: str, equal: str) -> str:
        below = " | ".join(f"shiftright(~{rest}, {(FIELD_BITS - 1) * (i + 1)}) & {1 << i}L" for i in range(len(reps)))
        ranked = (f"aggregate(array({', '.join(listed)}), 0L, (found, r) -> found | if({equal} & r.field != 0 AND "
                  f"coalesce(concat(md5(concat(r.prefix, {id_col})), {id_col}) <= get(r.keys, {zone}), false), r.bit, 0L))")
        return f"coalesce(({below} | if({equal} = 0, 0L, {ranked})) & ~({out}), 0L)"

    return [lambda: zone, rest, equal, mask]


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def holdout_split(obs: DataFrame, p: float = 0.1, seed: int = 1,
                  label: str = "rating", id_col: str = "rating_id") -> DataFrame:
    """Stratified holdout: ``drawn`` and ``role`` (``train`` or ``validation``) for every row.

    A drawn row is validation only if its user occurs in some undrawn row and
    its movie occurs in some undrawn row (two separate tests); every other
    row is training, so no row is lost.  Only the drawn rows are joined to
    the key sets of the undrawn rows.
    """
    marked = with_drawn(obs, "_drawn", Draw(p, seed, "holdout"), [0], label, id_col).selectExpr(*obs.columns, "_drawn != 0 AS drawn")
    undrawn = marked.where(~F.col("drawn"))
    users = stored_keys(undrawn.select("user_id").distinct()).withColumn("_u", F.lit(True))
    movies = stored_keys(undrawn.select("movie_id").distinct()).withColumn("_m", F.lit(True))
    held = (marked.where(F.col("drawn"))
            .join(users, "user_id", "left").join(movies, "movie_id", "left"))
    role = F.when(_flag("_u") & _flag("_m"), F.lit(VALIDATION)).otherwise(F.lit(TRAIN))
    cols = obs.columns + ["drawn"]
    return (undrawn.select(*cols, F.lit(TRAIN).alias("role"))
            .unionByName(held.select(*cols, role.alias("role"))))


def bernoulli_draw(id_col: Column | str, p: float, seed: int = 1, salt: str = "bernoulli") -> Column:
    """True for each row independently with probability ``p``, from a seeded hash of its id."""
    rid = F.col(id_col) if isinstance(id_col, str) else id_col
    h = F.xxhash64(F.lit(seed), F.lit(salt), rid)
    unit = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return unit < F.lit(float(p))


def approx_holdout_split(obs: DataFrame, p: float = 0.1, seed: int = 1,
                         id_col: str = "rating_id") -> DataFrame:
    """Holdout drawing each row independently with probability ``p``; no quantiles or quotas.

    Coverage is repaired as in :func:`holdout_split`.
    """
    marked = obs.withColumn("drawn", bernoulli_draw(id_col, p, seed, "holdout"))
    undrawn = marked.where(~F.col("drawn"))
    users = stored_keys(undrawn.select("user_id").distinct()).withColumn("_u", F.lit(True))
    movies = stored_keys(undrawn.select("movie_id").distinct()).withColumn("_m", F.lit(True))
    held = (marked.where(F.col("drawn"))
            .join(users, "user_id", "left").join(movies, "movie_id", "left"))
    role = F.when(_flag("_u") & _flag("_m"), F.lit(VALIDATION)).otherwise(F.lit(TRAIN))
    cols = obs.columns + ["drawn"]
    return (undrawn.select(*cols, F.lit(TRAIN).alias("role"))
            .unionByName(held.select(*cols, role.alias("role"))))


def part_col(rep: int) -> str:
    return f"part_{rep}"


def scored_col(rep: int) -> str:
    return f"scored_{rep}"


def mask_col(part: str) -> str:
    return f"reps_{part}"


def mask_columns() -> list[str]:
    """Columns with one bit per rep, the lowest for rep 1, set where a row is in a part of that rep.

    The parts are ``in`` (inner training), ``it`` (inner test), ``tr`` (training) and ``sc`` (scored test rows).
    """
    return [mask_col(part) for part in ("in", "it", "tr", "sc")]


def with_masks(membership: DataFrame, times: int) -> DataFrame:
    """``membership`` with the columns of :func:`mask_columns`, worked out from its parts unless it has them."""
    if set(mask_columns()) <= set(membership.columns):
        return membership
    tests = {"in": f"{{part}} = '{INNER_TRAIN}'", "it": f"{{part}} = '{INNER_TEST}'", "tr": f"{{part}} <> '{TEST}'", "sc": "{scored}"}
    return membership.selectExpr("*", *[
        " | ".join(f"if({test.format(part=part_col(r), scored=scored_col(r))}, {1 << (r - 1)}L, 0L)" for r in range(1, times + 1))
        + f" AS {mask_col(part)}" for part, test in tests.items()])


def resample_membership(train: DataFrame, times: int = 5, p: float = 0.2, inner_p: float = 0.2,
                        seed: int = 1, label: str = "rating",
                        id_col: str = "rating_id", keep: Sequence[str] | None = None) -> DataFrame:
    """Repeated stratified resamples of a training table and a tuning split inside each.

    One row per input row (not one per rep) with the columns ``keep``, by default all, and for each rep ``r``:

    * ``part_r``: ``test`` for the rep's test part (``p`` of each stratum);
      the rest is split again with ``inner_p`` and quantiles recomputed on
      it, into ``inner_train``, ``inner_test`` (drawn rows whose user and
      movie each occur in ``inner_train``) and ``dropped`` (other drawn rows);
    * ``scored_r``: a test row whose user and movie each occur in the rep's
      training part (every part but ``test``), the rows a rep is scored on.

    The columns of :func:`mask_columns` say the same in one number per part, for quick sums.

    Test parts of different reps are independent and may overlap.  The draws are read
    by several passes, so a large ``train`` should have the columns of :func:`with_key_starts`.
    """
    reps = list(range(1, times + 1))
    keep = list(keep or train.columns)
    marked = with_drawn(train, "_test", Draw(p, seed, "outer"), reps, label, id_col)
    marked = with_drawn(marked, "_inner", Draw(inner_p, seed, "inner"), reps, label, id_col, "_test")
    marked = marked.select(*dict.fromkeys([*keep, "user_id", "movie_id"]), "_test", "_inner")
    # The user flags, the movie flags and the joins read the draws, so these are written.
    marked = write_table(marked, new_folder(train.sparkSession, "draws"))

    def key_flags(key: str) -> DataFrame:
        return stored_keys(marked.groupBy(key).agg(F.expr(f"bit_or(~(_test | _inner)) AS {key}_in"),
                                                   F.expr(f"bit_or(~_test) AS {key}_tr")))

    joined = marked.join(key_flags("user_id"), "user_id").join(key_flags("movie_id"), "movie_id").selectExpr(
        *keep, "_test", "_inner", "user_id_in & movie_id_in AS _known_in", "user_id_tr & movie_id_tr AS _known_tr")
    out = []
    for r, bit in ((r, f"{1 << (r - 1)}L") for r in reps):
        out += [f"CASE WHEN _test & {bit} != 0 THEN '{TEST}' WHEN _inner & {bit} = 0 THEN '{INNER_TRAIN}' "
                f"WHEN _known_in & {bit} != 0 THEN '{INNER_TEST}' ELSE '{DROPPED}' END AS {part_col(r)}",
                f"_test & _known_tr & {bit} != 0 AS {scored_col(r)}"]
    every = f"{(1 << times) - 1}L"
    masks = {"in": f"~(_test | _inner) & {every}", "it": "_inner & ~_test & _known_in", "tr": f"~_test & {every}", "sc": "_test & _known_tr"}
    return joined.selectExpr(*keep, *out, *[f"{sql} AS {mask_col(part)}" for part, sql in masks.items()])


def outer_membership(train: DataFrame, times: int = 5, p: float = 0.2, seed: int = 1, label: str = "rating",
                     id_col: str = "rating_id") -> DataFrame:
    """The outer draws of :func:`resample_membership` alone: ``part_r`` is ``test`` or ``train``.

    For jobs that neither tune nor score; ``scored_r`` is false for every row.
    """
    parts = [f"if(_test & {1 << (r - 1)}L != 0, '{TEST}', '{TRAIN}') AS {part_col(r)}" for r in range(1, times + 1)]
    return with_drawn(train, "_test", Draw(p, seed, "outer"), range(1, times + 1), label, id_col).selectExpr(
        *train.columns, *parts, *[f"false AS {scored_col(r)}" for r in range(1, times + 1)],
        *[f"{f'~_test & {(1 << times) - 1}L' if part == 'tr' else '0L'} AS {mask_col(part)}" for part in ("in", "it", "tr", "sc")])


def explode_reps(membership: DataFrame, times: int, cols: Sequence[str]) -> DataFrame:
    """Long form of a membership table: one row per input row and rep, with ``rep`` and ``part``."""
    items = F.array(*[F.struct(F.lit(r).alias("rep"), F.col(part_col(r)).alias("part"))
                      for r in range(1, times + 1)])
    return membership.select(*cols, F.explode(items).alias("_r")).select(*cols, "_r.rep", "_r.part")
