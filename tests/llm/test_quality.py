"""Likeness to trusted text. All texts are made up for the test."""

from repopulse.llm.quality import judge


def test_every_trusted_document_makes_the_counts(spark):
    texts = [(n, " ".join(f"w{n}x{i}" for i in range(30))) for n in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(n, 1, 0) for n in range(20)], "doc_id long, quality int, toxic int")
    likeness = {r.doc_id: r.likeness for r in judge(docs, labels).select("doc.doc_id", "likeness").collect()}
    assert min(likeness[n] for n in range(20)) > max(likeness[n] for n in range(20, 40))
