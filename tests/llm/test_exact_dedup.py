import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from quayside.llm.exact_dedup import exact_copies, repeated_cells


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), sha) for i in ids]
    return sorted(out, key=repr)


def check(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, group_size int, digest string")
    got = exact_copies(docs.repartition(5), **options).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == brute_force(rows)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, f"text {rng.randint(0, 4000)}") for i in range(3000)]
    rows += [(i, "copied everywhere") for i in range(3000, 4500)]
    rows += [(5000, None), (5001, ""), (5002, " "), (5003, "Text 1"), (5004, "text 1"), (5005, "text 1 ")]
    rows += [(5006, "é"), (5007, "é"), (5008, "long " * 200_000), (5009, "long " * 200_000), (5010, "long " * 199_999)]
    rows += [(None, "text 1"), (None, "nowhere else"), (None, "nowhere else"), rows[0], rows[0], (-5, "alone"), (-6, "alone")]
    rng.shuffle(rows)
    check(spark, rows)
    # Hardly any cells, so that nearly all texts look repeated, and only groups too small to broadcast.
    check(spark, [(i, str(i // 2)) for i in range(40_000)], max_blocks=1, large_groups=2)


def test_texts_without_a_copy_are_not_grouped(spark):
    digests = spark.range(100_000).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"))
    blocks = 100_000 * 16 // 32_768 + 1
    assert repeated_cells(digests.limit(1), blocks).where(F.bitmap_count("bitmap") > 0).count() == 0
    cells = repeated_cells(digests, blocks).agg(F.sum(F.bitmap_count("bitmap"))).first()[0]
    assert 0 < cells < 0.01 * blocks * 32_768


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
