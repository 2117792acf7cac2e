"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source directory. All stages
except the last preserve the input schema, including extra columns. Null text is treated as empty,
and empty input produces empty output. The quality and redaction stages process each row
independently. The other stages drop rows with a null ``doc_id`` and treat rows with the same
``doc_id`` as a single document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.files import HadoopFiles, literal_path
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.packing import pack_documents
from tillbook.llm.pii import fit_default_detector, redact
from tillbook.llm.quality import drop_low_quality, fit_quality_model
from tillbook.llm.queries import held_out
from tillbook.llm.rows import read_corpus_table
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.tokens import read_vocabulary
from tillbook.workspace import IterationCheckpointer, store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the source ``labels`` table."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the source ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted = redact(docs, fit_default_detector(spark))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a packing plan that maps each document's tokens to training sequences and offsets."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_into_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's result as Parquet.

    If ``output`` is set, each result is saved there in a subdirectory named after its stage. To
    resume an interrupted run, pass the same source and output directories with ``resume=True``.
    The run restarts at the first stage without a complete output. Resuming requires a separate
    output directory for each corpus.
    """
    if resume and not output:
        raise ValueError("only a run with an output folder can be resumed")
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for name, apply_stage in STAGES:
        path = f"{output}/{name}"
        resume = resume and HadoopFiles(spark).exists(f"{path}/_SUCCESS")
        if resume:
            docs = spark.read.parquet(literal_path(path))
        else:
            result = apply_stage(spark, docs, sf_dir)
            docs = store(result, path) if output else checkpointer.stage(result)
    return docs
