import random

from pyspark.sql.functions import avg

from roadbeat.llm.queries import read_corpus_table, toxicity_scores
from roadbeat.llm.toxicity import score_toxicity, train_toxicity_model
from tests.frames import make_df
from tests.llm.corpus import collect_sorted_by_id, make_docs, generate_text

# Made-up insults.
INSULTS = ["grumbleworm", "snotwick", "blatherpup"]


def generate_toxic_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS) if n % 25 == 3 else word
        for n, word in enumerate(generate_text(seed, n_words).split())
    )


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        predictions.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_detects_toxicity_at_end_of_long_text_and_ignores_similar_words(spark):
    texts = [
        (
            generate_toxic_text(n, 100)
            if n % 4 == 0
            else f"{generate_text(n, 100)} grumblewood"
        )
        for n in range(200)
    ]
    labels = make_df(
        spark, "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(200)]
    )
    model = train_toxicity_model(make_docs(spark, texts), labels, docs_per_class=40)
    unseen_texts = [
        f"{generate_text(900, 9000)} {generate_toxic_text(901, 200).upper()}",
        generate_text(902, 9000),
        "grumblewood " * 20,
        "",
        None,
    ]
    toxic_score, *non_toxic_scores = (
        row.score
        for row in collect_sorted_by_id(
            score_toxicity(make_docs(spark, unseen_texts), model)
        )
    )
    assert 0.5 < toxic_score <= 1
    assert all(0 <= score < 0.5 for score in non_toxic_scores)


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_docs(spark, ["some text", None])
    model = train_toxicity_model(docs, make_df(spark, "doc_id long, toxic int", []))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.5, 0.5]
