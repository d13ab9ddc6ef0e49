"""Every operator on empty tables, repeated rows, null ids and extra columns with clashing names."""

import pytest

from strata.llm import collocations, decontamination, embeddings, languages, mixing, near_duplicates, personal, resharding, secrets, tokens, toxicity

# Documents made up for these tests, with columns that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, id long, size string, spans string, part int"
TEXTS = ["The quick brown fox jumps over the lazy dog again", "the quick brown fox", "token = abcdefgh12", "", None, "mail a.b@c.example", "été à la plage", "1 2 3"]
ROWS = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, 0, "x", "y", 1) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None, None, None, None, None, None)]


def items(spark):
    return spark.createDataFrame([(1, "brown fox jumps over"), (None, None)], "item_id long, text string")


def toxic(docs):
    return docs.where("doc_id IS NOT NULL").selectExpr("doc_id", "CAST(doc_id % 2 AS int) toxic")


OPERATORS = {
    "near_duplicates": lambda spark, docs: near_duplicates.near_duplicates(docs),
    "contamination": lambda spark, docs: decontamination.contamination(docs, items(spark)),
    "mixing": lambda spark, docs: mixing.mix(docs),
    "resharding": lambda spark, docs: resharding.reshard(docs, shards=3, old_shards=2),
    "languages": lambda spark, docs: languages.label_languages(docs, languages.train(docs)),
    "secrets": lambda spark, docs: secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs, "doc_id", "text", 100))),
    "toxicity": lambda spark, docs: toxicity.score_toxicity(docs, toxicity.train(docs, toxic(docs))),
    "tokens": lambda spark, docs: tokens.count_tokens(docs, tokens.Vocabulary({"a": -1.0, "b": -2.0}, False)),
    "personal": lambda spark, docs: personal.find_personal_data(docs, personal.train(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, name):
    docs = spark.createDataFrame(ROWS * 2, SCHEMA)
    found = OPERATORS[name](spark, docs).collect()
    count = lambda ids: {i: ids.count(i) for i in ids}
    assert count([r.doc_id for r in found]) == count([r[0] for r in ROWS * 2])
    # Rows with the same id and text have the same result, but for their place in the result.
    placed = {"mixing": {"taken", "copies"}, "resharding": {"slot", "shard"}}.get(name, set())
    results = {(r.doc_id, repr({k: v for k, v in r.asDict(True).items() if k not in placed})) for r in found}
    assert len(results) == len(ROWS)
    assert OPERATORS[name](spark, docs.where("false")).collect() == []


def test_vectors_on_odd_tables(spark):
    rows = [(1, [1.0, 0.0], 1, "x"), (2, [1.0, 0.01], 1, "x"), (3, None, 1, "x"), (4, [0.0, 0.0], 1, "x"), (5, [1.0, 0.0], None, "x")]
    vectors = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<float>, label int, code string")
    found = {(r.vec_id, r.component_id) for r in embeddings.near_vectors(vectors).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)}
    assert embeddings.near_vectors(vectors.where("false")).collect() == []


def test_phrases_count_repeated_documents(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = collocations.collocations(docs.union(docs), least=4).collect()
    assert {r.a for r in found if r.lang == "und"} == {4}
