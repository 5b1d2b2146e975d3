"""Quality rules, languages and quality scores on small made-up texts, against plain versions of the same rules."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from candlestream.llm import jobs, language_id, quality_classifier, quality_rules
from candlestream.llm.textblocks import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the test.
TEXTS = [
    None, "", " \t\n ", "one", "a b c d e f g h a b c d e f g h x", "x " * 40, "line one\nline one\n\nline two\r\nline one\n",
    "é ü $$$ <b>|</b> 日本   ok", "word" * 5000, " ".join(f"w{i % 97}" for i in range(3000)),
    "The old bridge over the river was closed for the winter because its stones had moved in the last flood, and the "
    "people of the town took the ferry until spring came.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "mine", True) for i, text in enumerate([*TEXTS, TEXTS[-1]])]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string, kept boolean").repartition(3)


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum((text or "").count(x) for x in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_the_plain_rules(docs):
    ratios = np.zeros(quality_rules.BUCKETS, dtype=np.int64)
    found = quality_rules.quality_verdicts(docs, ratios, result="verdict").select("doc_id", "text", "kept", "verdict.*")
    for row in found.toPandas().itertuples(index=False):
        counts = plain_counts(row.text)
        assert tuple(row[3:8]) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])


def test_blocks_of_any_size_give_the_same_verdicts():
    texts = pa.array(TEXTS, pa.string())
    ratios = np.arange(quality_rules.BUCKETS) % 1001 - 500
    by_size = [
        np.column_stack([np.concatenate(c) for c in zip(*(
            quality_rules.judge_block(b, ratios, 0.0) for b in text_blocks(texts.slice(1), size)))])
        for size in (1, 300, 1 << 20)]
    assert (by_size[0] == by_size[1]).all() and (by_size[0] == by_size[2]).all()


def test_text_unlike_the_trusted_documents_is_rejected(spark):
    good = [f"the river and the town {i} were quiet in the morning while {i + 1} boats lay at the pier waiting for wind "
            "and rain" for i in range(60)]
    bad = [" ".join(f"BUY{j % 5}!! $$$ NOW!!" for j in range(i, i + 30)) + f" {i}" for i in range(60)]
    rows = [(i, text, i % 2 == 0 and i < 60) for i, text in enumerate(good + bad)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean")
    ratios = quality_rules.corpus_ratios(frame, "text", "trusted")
    kept = {r.doc_id for r in quality_rules.quality_verdicts(frame, ratios).where("quality.kept").collect()}
    assert kept == set(range(60))
    assert not quality_rules.corpus_ratios(frame.where("not trusted"), "text", "trusted").any()


def test_languages_by_rank_order(spark):
    # Made up for the test.
    taught = [("the cat and the dog are in the house with the others", "en"), ("this is what they think of that", "en"),
              ("der Hund und die Katze sind in dem Haus mit den anderen", "de"), ("das ist was sie davon denken", "de"),
              ("no language", None), (None, "en")] * 3
    profiles = language_id.language_profiles(spark.createDataFrame(taught, "text string, lang string"))
    assert profiles.languages == ["de", "en"]
    asked = [(1, "the house and the others"), (2, "die anderen und das Haus"), (3, None), (4, " 12 !? "), (5, "")]
    frame = spark.createDataFrame([(*r, "x") for r in asked], "doc_id long, text string, language string")
    found = language_id.with_language(frame, profiles, result="found").select("doc_id", "found.*").toPandas()
    assert dict(zip(found.doc_id, found.lang_pred)) == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert found.score.between(0, 1).all()
    empty = language_id.language_profiles(spark.createDataFrame([], "text string, lang string"))
    assert language_id.nearest_language("the house", empty) == ("und", 0.0)


def number(gram):
    """The n-gram as a whole number, by which ties are broken."""
    return sum(ord(char) << language_id.CHAR_BITS * i for i, char in enumerate(reversed(gram)))


def plain_language(text, profiles):
    """The same answer by lists and a loop."""
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    grams = Counter(letters[i:i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1))
    grams = {g: n for g, n in grams.items() if g.strip() and not (len(g) == 3 and g[1] == " ")}
    top = sorted(grams, key=lambda g: (-grams[g], number(g)))[:language_id.PROFILE_SIZE]
    away = {lang: sum(abs(i - place[g]) if g in place else language_id.PROFILE_SIZE for i, g in enumerate(top))
            for lang, place in profiles.items()}
    return min(sorted(away), key=away.get)


def test_languages_equal_a_plain_version(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/sf0.001/documents.parquet").dropna(subset=["text"])
    profiles = language_id.language_profiles(spark.createDataFrame(docs[["text", "lang"]]))
    places = {lang: {} for lang in profiles.languages}
    for gram, row in zip(profiles.grams.tolist(), profiles.places):
        text = "".join(chr(gram >> language_id.CHAR_BITS * i & (1 << language_id.CHAR_BITS) - 1) for i in (2, 1, 0)).strip("\0")
        for lang, place in zip(profiles.languages, row):
            if place < profiles.size:
                places[lang][text] = place
    asked = [text for text in docs.text if re.search("[a-z]", text)]
    assert [language_id.nearest_language(x, profiles)[0] for x in asked] == [plain_language(x, places) for x in asked]


def test_untaught_languages_are_rejected_and_taught_texts_kept(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("lang = 'en' or lang is null")
    # Polish and Russian sentences made up for the test.
    foreign = ["W tym roku zima przyszła wcześnie i mieszkańcy miasta musieli przygotować się na długie miesiące mrozu, a "
               "dzieci cieszyły się ze śniegu, który leżał na wszystkich dachach i ulicach aż do wiosny.",
               "В этом году зима пришла рано, и жители города должны были готовиться к долгим месяцам мороза."]
    extra = spark.createDataFrame([(-i, text) for i, text in enumerate(foreign, 1)], "doc_id long, text string")
    kept = {r.doc_id for r in jobs.in_known_language(spark, docs.unionByName(extra, True), "").select("doc_id").collect()}
    taught = {r.doc_id for r in docs.where("lang = 'en' and text rlike '[a-z]'").select("doc_id").collect()}
    assert taught <= kept and not kept & {-1, -2}


def test_held_out_documents_get_their_language_and_quality(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    truth = pd.read_parquet(f"{tables}/documents.parquet")[["doc_id", "lang"]].merge(
        pd.read_parquet(f"{tables}/labels.parquet"), how="left")
    languages = jobs.document_languages(spark, tables).toPandas().merge(truth)
    unseen = languages[languages.held_out & languages.lang.notna()]
    assert (unseen.lang == unseen.lang_pred).mean() > 0.97
    scores = jobs.document_quality_scores(spark, tables).toPandas().merge(truth)
    unseen = scores[scores.held_out & scores.quality.notna()]
    assert (unseen.predicted == unseen.quality).mean() > 0.95
    assert scores.score.between(0, 1).all() and len(scores) == len(truth)


def test_scores_of_odd_texts_and_without_labels(docs):
    near = quality_classifier.fit_neighbours(["plain words here"] * 3 + ["!!!! $$$$ !!!!"], [1, 1, 1, 0], (0.25, 0.75))
    found = quality_classifier.with_quality_score(docs, near, result="s").select("doc_id", "s.*").toPandas()
    assert len(found) == len(TEXTS) + 1 and found.score.between(0, 1).all()
    assert found.set_index("doc_id").score[[0, 1]].tolist() == pytest.approx([0.75, 0.75])
    none = quality_classifier.with_quality_score(docs, None, result="s").select("s.*").toPandas()
    assert (none.score == 0).all()
