"""Text typing, distances and local times at their edges."""

import datetime as dt

from pyspark.sql import functions as F
from cardsentry.functions.numbers import strict_double, strict_long
from cardsentry.plans import jobs
from cardsentry.sources.profiles import decode_card_list


def test_numbers_lose_white_space_and_must_be_whole(spark):
    texts = ["\t7\n", " 7.0 ", "7.00000000001", "1e3", "nan", "", "1,5", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", strict_long(F.col("t")), strict_double(F.col("t"))).orderBy("i").collect()
    assert [r[1] for r in found] == [7, 7, None, 1000, None, None, None, None]
    assert found[2][2] == 7.00000000001


def test_card_lists_end_where_their_text_ends(spark):
    texts = ["[1, 2]", "[]", "[1,2] x", "[12, 15", '["1"]', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] for r in rows.orderBy("i").select(decode_card_list(F.col("t"))).collect()]
    assert found == [[1, 2], [], None, None, None, None]


def test_seeded_tables_stay_unless_forced(spark, small_dir, tmp_path):
    def parts():
        return sorted(p.name for p in tmp_path.rglob("part-*"))

    jobs.seed_profile_tables(spark, small_dir, target=str(tmp_path))
    before = parts()
    jobs.seed_profile_tables(spark, small_dir, target=str(tmp_path))
    assert parts() == before
    jobs.seed_profile_tables(spark, small_dir, force=True, target=str(tmp_path))
    assert parts() != before
