"""Labels are matched with documents without moving the texts."""

from __future__ import annotations

import pytest

from marquee.llm.mixing import fit_domains
from marquee.llm.quality import keep_good_documents


@pytest.fixture
def texts_joined(spark, monkeypatch):
    """The numbers of texts that were joined by key, one number per join."""
    frame, found = type(spark.range(1)), []
    join = frame.join

    def counted(self, other, *args, **kwargs):
        if "text" in self.columns and {"doc_id", "key", "_key"} & set(other.columns):
            found.append(self.count())
        return join(self, other, *args, **kwargs)

    monkeypatch.setattr(frame, "join", counted)
    return found


def test_only_chosen_texts_meet_their_domains(spark, texts_joined):
    # Made-up texts of two domains.
    documents = spark.range(2000).selectExpr("id AS doc_id", "concat(IF(id % 2 = 0, 'fine', 'awful'), ' words ', id) AS text")
    domains = documents.selectExpr("doc_id", "IF(doc_id % 2 = 0, 'good', 'poor') AS domain")
    assert fit_domains(documents, domains, "doc_id", "text", most_texts=50).names == ["good", "poor"]
    assert 0 < sum(texts_joined) < 200


def test_quality_rules_join_no_texts(spark, texts_joined):
    # Made-up texts: even ones are long enough and hold no repeats.
    documents = spark.range(40).selectExpr(
        "id AS doc_id", "'en' AS lang", "IF(id % 2 = 0, array_join(transform(sequence(1, 80), i -> concat('w', i * (id + 1))), ' '), 'short') AS text"
    )
    labels = documents.selectExpr("doc_id", "CAST(1 - doc_id % 2 AS INT) AS quality")
    kept = keep_good_documents(documents, labels).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 40, 2))
    assert texts_joined == []
