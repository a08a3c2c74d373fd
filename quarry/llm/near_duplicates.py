"""Near-duplicate classes by weighted MinHash with darts, banded joins and an exact check.

Darts are thrown at every element of a set: a Poisson process over weight and time whose
darts are hashes of the element. Those that land below the element's weight count, each on
one coordinate of the signature, and every coordinate keeps its earliest dart. Two sets
agree on a coordinate with the probability of their weighted Jaccard similarity. Large sets
fill all coordinates within a short time, so most of their elements get no dart at all.

Documents are compared as sets of five-word shingles of weight 1. Those that agree on a band
of the signature are candidates; candidates are linked if their exact similarity reaches the
threshold, and linked documents form classes. All documents of a band are compared with its
first few. Only bands that are still of several classes then, as large groups of rather similar
texts have them, are compared throughout, block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.set_links import connected_classes, link_block, pack, similar, stored
from quarry.session import fresh_path, remove

SHINGLE_WORDS = 5
BANDS, ROWS = 40, 6  # at a similarity of 0.8, all bands miss a pair with probability 5e-6
FIRST_RATE = 1 / 32  # darts per element in the first stretch of time; every later one doubles all time so far
LEADERS = 8          # documents of a band that all others of the band are compared with
BLOCK = 1000         # documents in a block of a crowd
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of ``a`` and ``b`` (the splitmix64 finalizer)."""
    step = 0x9E3779B97F4A7C15
    x = a ^ (np.uint64(b * step % 2**64) if isinstance(b, int) else b * np.uint64(step))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def poisson_steps(rate: float) -> np.ndarray:
    """Cumulative chances of 0, 1, 2, ... darts as 64-bit thresholds."""
    chances = [np.exp(-rate)]
    while chances[-1] > 1e-18:
        chances.append(chances[-1] * rate / len(chances))
    return np.minimum(np.cumsum(chances) * 2.0**64, 2.0**64 - 2048).astype(np.uint64)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """One signature of ``size`` coordinates for each of ``n_sets`` weighted sets.

    ``elements`` (64-bit), ``weights`` (above 0, up to 1) and ``sets`` (number of the set) are
    parallel. A set without elements keeps EMPTY on all coordinates.
    """
    signature = np.full(n_sets * size, EMPTY, np.uint64)
    stretch = 0
    while len(elements):
        rate = FIRST_RATE * 2.0 ** max(stretch - 1, 0)
        bits = max(0, int(np.ceil(np.log2(rate))))  # a long stretch is cut into parts of at most one dart each
        e = mix(elements, stretch + 1)
        part = np.tile(np.arange(1 << bits, dtype=np.uint64), len(e))
        e = mix(np.repeat(e, 1 << bits), part)
        count = np.searchsorted(poisson_steps(rate / (1 << bits)), e, side="right")
        hit = np.flatnonzero(count)
        source = np.repeat(hit, count[hit])
        nth = np.arange(len(source)) - np.repeat(np.cumsum(count[hit]) - count[hit], count[hit])
        dart = mix(e[source], nth.astype(np.uint64) + np.uint64(1))
        owner = source >> bits
        place = mix(dart, 1)
        below = (place >> np.uint64(11)).astype(float) * 2.0**-53 < weights[owner]
        dart, place, source, owner = dart[below], mix(place[below], 2), source[below], owner[below]
        time = (np.uint64(stretch << 58) | (part[source] << np.uint64(58 - bits)) | (dart >> np.uint64(6 + bits)))
        np.minimum.at(signature, sets[owner] * size + (place % np.uint64(size)).astype(np.int64), time)
        stretch += 1
        open_ = (signature.reshape(n_sets, size) == EMPTY).any(axis=1)[sets]
        elements, weights, sets = elements[open_], weights[open_], sets[open_]
    return signature.reshape(n_sets, size)


def shingle_sets(documents: list[np.ndarray], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of documents given as word hashes; short texts are one shingle."""
    out = []
    for words in documents:
        words = np.asarray(words, np.int64).view(np.uint64)
        if 0 < len(words) < width:
            words = np.concatenate([words, np.zeros(width - len(words), np.uint64)])
        n = max(0, len(words) - width + 1)
        code = np.zeros(n, np.uint64)
        for k in range(width):
            code = code * np.uint64(0x5851F42D4C957F2D) + words[k:k + n]
        code = np.sort(mix(code, 7))
        out.append(code[np.diff(code, prepend=~code[:1]) != 0])
    return out


def word_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def describe_sets(words: pd.Series) -> pd.DataFrame:
    """Size and hash of the shingle set, one hash per band, and the packed shingles."""
    rows = []
    for start in range(0, len(words), 500):
        sets = shingle_sets(words.iloc[start:start + 500].tolist())
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        signature = dart_signatures(flat, np.ones(len(flat)), owner, len(sets), BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
        for k in range(ROWS):
            band = mix(band * np.uint64(0x2545F4914F6CDD1D) + signature[:, :, k], k + 1)
        for shingles, bands in zip(sets, band.view(np.int64)):
            content = mix(np.add.reduce(mix(shingles, 3), keepdims=True), len(shingles)).view(np.int64)[0]
            rows.append((len(shingles), int(content), bands, pack(shingles)) if len(shingles) else (0, None, [], b""))
    return pd.DataFrame(rows, columns=["n", "content", "bands", "codes"])


def crowd_cells(placed: DataFrame) -> DataFrame:
    """Which documents of bands with several classes (``band``, ``content``, ``label``) to compare in which cell.

    Bands with a document in common make a crowd. Its largest class is not compared within
    itself; all other documents are compared with it and with each other.
    """
    first = placed.groupBy("content").agg(F.min("band").alias("_first"))
    bands = connected_classes(placed.join(first, "content").select(F.col("band").alias("a"), F.col("_first").alias("b")).distinct())
    crowds = stored(placed.join(bands.withColumnRenamed("label", "crowd"), F.col("band") == F.col("node"))
                    .select("crowd", "content", "label").distinct(), "crowds")
    classes = crowds.groupBy("crowd", "label").agg(F.count("*").alias("_n"))
    sizes = classes.groupBy("crowd").agg(F.max(F.struct("_n", "label")).alias("_main"), F.sum("_n").alias("_all")).select(
        "crowd", F.col("_main.label").alias("_main"), F.ceil(F.col("_main._n") / BLOCK).alias("main_blocks"),
        F.ceil((F.col("_all") - F.col("_main._n")) / BLOCK).alias("blocks"))
    dealt = (crowds.join(sizes, "crowd").withColumn("main", F.col("label") == F.col("_main"))
             .withColumn("own", F.pmod(F.xxhash64("content"), F.when(F.col("main"), F.col("main_blocks")).otherwise(F.col("blocks")))))
    # A cell is a block p of the other documents with another one, q, or with a block q of the largest class.
    number = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias("k") for n in ("blocks", "main_blocks")}
    main, others = dealt.where("main"), dealt.where("NOT main")
    return (others.select("crowd", "content", "own", number["blocks"])
            .selectExpr("crowd", "content", "false AS main", "least(own, k) AS p", "greatest(own, k) AS q", "own <= k AS first")
            .union(others.select("crowd", "content", "own", number["main_blocks"])
                   .selectExpr("crowd", "content", "true", "own", "k", "true"))
            .union(main.select("crowd", "content", "own", number["blocks"]).selectExpr("crowd", "content", "true", "k", "own", "false")))


def near_duplicate_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The near-duplicate class of every document.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``class_id``,
    the least id of its class. Two documents are linked if the Jaccard similarity of their
    sets of five-word shingles is at least ``percent`` percent; a text of one to four words is
    one shingle. Texts with equal sets count once, however many there are. A text without words
    (NULL, empty or blank) is like no other and is its own class. Other columns are ignored.

    Every document of a band is compared with the band's first ``LEADERS`` in hashed order, which
    settles small bands and large groups of copies. What is left are larger bands of several
    classes: their documents are compared in blocks, so no link between classes is lost.
    """
    describe = F.pandas_udf(describe_sets, "n long, content long, bands array<long>, codes binary")
    spark = docs.sparkSession
    path = fresh_path(spark, "shingle-sets")
    docs.select("doc_id", describe(word_hashes(F.col("text"))).alias("_set")).select("doc_id", "_set.*").write.parquet(path)
    described = spark.read.parquet(path)
    members = (described.where("content IS NOT NULL").select("content", "bands").dropDuplicates(["content"])
               .select("content", F.explode("bands").alias("band")))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "band"), "band-members")
    sets = stored(described.join(members.select("content").distinct(), "content", "left_semi")
                  .groupBy("content").agg(F.first("n").alias("n"), F.first("codes").alias("codes")), "candidate-sets")

    in_order = Window.partitionBy("band").orderBy(F.xxhash64("content"), "content")
    leaders = (members.withColumn("_nth", F.row_number().over(in_order)).where(F.col("_nth") <= LEADERS)
               .select("band", F.col("content").alias("_leader")))
    pairs = (members.join(leaders.hint("merge"), "band").where("content <> _leader")
             .select(F.least("content", "_leader").alias("a"), F.greatest("content", "_leader").alias("b")).distinct())
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("content").alias(x), F.col("codes").alias(f"_{x}")).hint("merge"), x)
    links = pairs.where(F.pandas_udf(similar(percent), "boolean")("_a", "_b")).select("a", "b")
    labels = connected_classes(links)

    placed = with_labels(members.where(F.col("size") > LEADERS + 1), labels)
    mixed = placed.groupBy("band").agg(F.min("label").alias("_l"), F.max("label").alias("_m")).where("_l < _m").select("band")
    cells = crowd_cells(stored(placed.join(mixed, "band").select("band", "content", "label"), "mixed-bands"))
    more = (cells.join(sets.hint("merge"), "content").groupBy("crowd", "main", "p", "q")
            .applyInPandas(link_block(percent), "a long, b long"))
    labels = connected_classes(more.union(labels.select("node", "label")))
    classes = stored(with_labels(described.select("doc_id", "content"), labels), "classes")
    remove(spark, path)  # the shingles take more room than the texts
    least = classes.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("_least"))
    return classes.join(least, "label", "left").select("doc_id", F.coalesce("_least", "doc_id").alias("class_id"))


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the class label of their ``content``, which is itself where nothing is linked."""
    return (rows.join(labels.withColumnRenamed("label", "_label").hint("merge"), F.col("content") == F.col("node"), "left")
            .withColumn("label", F.coalesce("_label", "content")).drop("node", "_label"))
