import pyarrow as pa

from barledger.llm.rows import document_key, filter_by_keys, split_batches_by_size
from barledger.scratch import materialize
from barledger.session import temporarily
from tests.support import get_executed_plan


def test_filter_by_keys_shuffles_each_join_side_once(spark):
    docs_df = spark.range(10).selectExpr("id AS doc_id", "string(id) AS text")
    join_key = document_key("doc_id", "text")
    keys_df = materialize(
        docs_df.filter("doc_id < 3").select(join_key.alias("key")), "kept"
    )
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = filter_by_keys(docs_df, join_key, keys_df)
        assert (
            get_executed_plan(filtered_df).count("Exchange") == 2
            and filtered_df.count() == 3
        )


def test_splits_batches_on_row_boundaries_without_data_loss():
    texts = ["a", None, "b" * 5_000_000, "", *["c" * 1_000_000] * 5]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches_by_size(batches, "text")
    ]
    assert sum(chunks, []) == texts and len(chunks) > 3
