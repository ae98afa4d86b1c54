"""Score text quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. Its few thousand weights are
serialized with each task, so scoring needs no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, pmod, xxhash64

from stayscout.llm import byte_network
from stayscout.llm.batches import apply_to_rows
from stayscout.llm.byte_network import Network
from stayscout.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    select_keyed_texts,
    text_bytes,
)
from stayscout.llm.workspace import workspace
from stayscout.sources.tables import create_small_df


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 8000,
    sample_bytes: int = 32 << 20,
    steps: int = 800,
    seed: int = 0,
) -> Network:
    """Train a network to predict ``labels.quality`` (0 or 1, by ``doc_id``) from text bytes alone.

    Whole texts are sampled by hash, up to ``sample_documents`` texts and ``sample_bytes`` in total.
    Null ids and null labels are ignored, duplicate rows count once, and conflicting labels are
    averaged. If there are no labelled texts, the network scores every text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sizes = documents.select(
        "doc_id", *key_columns(), octet_length(text_bytes()).alias("size")
    )
    with workspace(documents.sparkSession) as work:
        labelled = work.save(sizes.distinct().join(targets, "doc_id"))
        # Pre-filter by hash; otherwise every task would return a full-size sample.
        hash_bucket = pmod(xxhash64(*DOCUMENT_KEY), lit(labelled.count() + 1))
        candidates = labelled.filter(hash_bucket < 2 * sample_documents)
        sampled_rows = candidates.orderBy(hash_bucket, *DOCUMENT_KEY).take(
            sample_documents
        )

    selected, remaining_bytes = [], sample_bytes
    for row in sampled_rows:
        if row.size <= remaining_bytes:
            selected.append((row.id, row.version, row.label))
            remaining_bytes -= row.size
    sample_labels = create_small_df(
        documents.sparkSession, selected, "id long, version long, label double"
    )
    texts = (
        select_keyed_texts(documents)
        .join(broadcast(sample_labels), list(DOCUMENT_KEY))
        .dropDuplicates(list(DOCUMENT_KEY))
    )
    sample = sorted(texts.collect())
    contents = [bytes(row.content) for row in sample]
    return byte_network.train(contents, [row.label for row in sample], steps, seed)


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """Add ``quality_score``, the probability of label 1 predicted from the full ``text``.

    Null texts are scored as empty. Rows are scored independently, so ids, duplicate rows and other
    columns have no effect. An existing ``quality_score`` column is overwritten.
    """
    score = apply_to_rows(network.probability, "double", text_bytes())
    return documents.withColumn("quality_score", score)
