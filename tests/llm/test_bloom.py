import pytest

from lineloom.llm.bloom import BloomFilter
from tests.llm.corpus import get_physical_plan


@pytest.mark.parametrize("words, let_through", [(1 << 21, 0.05), (500, 0.08), (1, 1)])
def test_no_false_negatives_and_bounded_false_positive_rate(spark, words, let_through):
    candidates_df, absent_df = BloomFilter(spark.range(5000), words).split(
        spark.range(25_000), "id"
    )
    assert candidates_df.where("id < 5000").count() == 5000
    assert (
        20_000 - absent_df.count()
        == candidates_df.count() - 5000
        <= let_through * 20_000
    )
    assert "Exchange hash" not in get_physical_plan(candidates_df)
