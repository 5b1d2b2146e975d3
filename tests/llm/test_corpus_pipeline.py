"""The whole corpus pipeline on a small table with planted copies, junk and an empty one."""

from candlestream.llm import jobs
from candlestream.session import new_run_folder


def stages(spark, docs, tables):
    """The rows after every stage."""
    found = []
    for stage in (jobs.passing_quality, jobs.in_known_language, jobs.without_copies, jobs.without_near_copies,
                  jobs.in_length_buckets):
        path = new_run_folder(spark, "stage")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        found.append(docs)
    return found


def test_stages_drop_what_they_name_and_keep_the_rest(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = docs.where("lang = 'en' and length(text) between 2000 and 4000").orderBy("doc_id").limit(1)
    text = clean.first().text
    # Copies, a near copy and junk, made up for the test; one copy repeats its id as well.
    planted = [(-1, text), (-1, text), (-2, text.replace(" ", "\n")), (-3, text + " Indeed."), (-4, "$$$ " * 30), (-5, None)]
    more = spark.createDataFrame(planted, "doc_id long, text string")
    quality, language, exact, near, packed = stages(spark, docs.unionByName(more, True), tables)
    ids = [sorted(r.doc_id for r in stage.where("doc_id < 0").collect()) for stage in (quality, language, exact, near)]
    assert ids[0] == ids[1] == [-3, -2, -1, -1]
    assert len(ids[2]) == 2 and ids[2][0] == -3 and len(ids[3]) <= 1
    assert quality.columns == language.columns == exact.columns == near.columns == docs.columns
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in near.select("doc_id").collect()}


def test_an_empty_table_goes_through_all_stages(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id is null")
    assert [stage.count() for stage in stages(spark, docs, tables)] == [0] * 5
