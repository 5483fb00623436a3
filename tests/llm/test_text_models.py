"""Language identification, toxicity, the language model and personal data on small texts made up here."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import language_id, maxent_lm, personal_data, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double"


def documents(spark, rows):
    """Rows of (doc_id, text, lang), with a column whose name results use too."""
    return spark.createDataFrame([(i, t, lang, "s", 9.0) for i, t, lang in rows], SCHEMA)


ENGLISH = ["the cat sat on the mat", "the dog is in the house", "this is the end of the day"]
GERMAN = ["die Katze sitzt auf der Matte", "der Hund ist in dem Haus", "das ist das Ende des Tages"]


@pytest.fixture(scope="module")
def speech(spark):
    rows = [(i, t, "en") for i, t in enumerate(ENGLISH)] + [(10 + i, t, "de") for i, t in enumerate(GERMAN)]
    return documents(spark, [*rows, (20, None, "en"), (21, "no language given", None)])


def test_languages_by_words_and_by_ngrams_of_unseen_words(spark, speech):
    model = language_id.learn_languages(speech)
    assert model.langs == ["de", "en"]
    asked = [(1, "the house", None), (2, "HUND und Katzen", None), (3, None, None), (4, "", None), (5, "12 + 3 !", None), (7, "½ ² 5", None),
             (6, "the dog " * 60_000, None), (6, "the dog", None)]
    got = language_id.predict_languages(documents(spark, asked), model).collect()
    assert [r["lang_pred"] for r in sorted(got, key=lambda r: r["doc_id"])] == ["en", "de", "und", "und", "und", "en", "en", "und"]
    assert all(0 <= r["score"] <= 1 for r in got)
    kept = language_id.keep_known_languages(documents(spark, asked), model)
    assert kept.columns == speech.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 6, 6]


def test_without_labels_every_language_is_unknown(spark, speech):
    model = language_id.learn_languages(speech.limit(0))
    assert {r["lang_pred"] for r in language_id.predict_languages(speech, model).collect()} == {"und"}


def test_words_of_any_script_are_read_by_their_letters():
    rows, there = toxicity.characters(["погода", "привет", "καιρός"])
    assert there.sum(1).tolist() == [6, 6, 6] and len({tuple(r) for r in rows.tolist()}) == 3


def test_gradients_match_finite_differences():
    network = toxicity.ToxicityNetwork()
    network.part = {k: v.astype("f8") for k, v in network.part.items()}
    held = np.zeros((2, toxicity.WINDOW), "i4")
    held[0, :4], held[1, :2] = [1, 2, 3, 1], [2, 3]
    words, truth = ["one", "two", "three"], np.array([1.0, 0.0])

    def loss():
        network.forget()
        network.numbers |= {w: i + 1 for i, w in enumerate(words)}
        scores = network.score_windows(held).astype("f8")
        return -np.mean(truth * np.log(scores) + (1 - truth) * np.log(1 - scores))

    found = network.gradients(words, held, truth)
    for name in ("out", "look", "back0", "back1", "in0", "in1", "bias0", "level", "gram"):
        part = network.part[name]
        at = np.unravel_index(np.abs(found[name]).argmax(), part.shape)
        part[at] += 1e-2
        above = loss()
        part[at] -= 2e-2
        slope = (above - loss()) / 2e-2
        part[at] += 1e-2
        assert slope == pytest.approx(found[name][at], rel=0.05, abs=1e-4), name


def test_toxicity_on_held_out_texts_wherever_the_insult_stands(spark):
    # Made-up prose with and without insults.
    draw = np.random.default_rng(3)
    plain = [f"{a}{b}" for a in ("ma", "to", "ri", "ne", "su") for b in ("la", "ber", "ting", "co", "dem", "fa")]

    def text(toxic, n):
        words = draw.choice(plain, n).tolist()
        if toxic:
            words[draw.integers(n)] = draw.choice(["idiot", "moron"])
        return " ".join(words)

    texts, labels = [text(i % 2, 20) for i in range(600)], np.array([i % 2 for i in range(600)], "f4")
    network = toxicity.ToxicityNetwork().fit(texts, labels)
    held_out = [text(i % 2, 150) for i in range(60)]
    assert np.mean((network.score(held_out) >= 0.5) == np.array([i % 2 for i in range(60)])) >= 0.95
    rows = documents(spark, [(1, None, None), (2, "", None), (3, "x" * 100_000, None), (4, held_out[1], None), (4, held_out[1], None)])
    got = [r[0] for r in rows.select(toxicity.toxicity_of(network, rows)("text")).collect()]
    assert all(0 <= s <= 1 for s in got) and got[0] == got[1] and got[3] == got[4]


def test_language_model_scores_against_plain_counts(spark):
    training = [(i, t, None) for i, t in enumerate((ENGLISH + GERMAN) * 5)]
    asked = [(1, "the cat is in the house", None), (2, None, None), (3, "", None), (4, "unseen Words here", None), (5, "der hund " * 400, None)]
    settings = {"n_listed": 6, "n_leading": 3, "steps": 10, "n_tasks": 2}
    got = {r["doc_id"]: r for r in maxent_lm.score_texts(documents(spark, asked), documents(spark, training), **settings).collect()}
    counts = Counter(w for _, t, _ in training for w in [*t.lower().split(), ""])
    n, v = sum(counts.values()), len(counts)
    for doc_id, text, _ in asked:
        tokens = [*(text or "").lower().split(), ""]
        row = got[doc_id]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert row["score"] <= 0
    assert got[1]["score"] > got[1]["base_score"]


@pytest.mark.parametrize("n_listed", [1000, 1])
def test_language_model_knows_which_words_follow_each_other(spark, n_listed):
    """Also where all words are in one class, and where they are too rare for the word list."""
    pairs = [(f"one{i}", f"two{i}") for i in range(60)]
    training = [(i, " ".join(pairs[i % 60]), None) for i in range(1200)]
    asked = [(0, " ".join(f"{a} {b}" for a, b in pairs), None), (1, " ".join(f"{a} {pairs[i - 7][1]}" for i, (a, _) in enumerate(pairs)), None)]
    scores = maxent_lm.score_texts(documents(spark, asked), documents(spark, training), n_listed=n_listed, n_leading=1, n_tasks=2)
    right, swapped = (r["score"] for r in scores.orderBy("doc_id").collect())
    assert right > swapped + 10


def test_language_model_learns_which_words_follow_in_one_pass(spark):
    """Each word has one follower, so a trained model is nearly sure of it after a single pass over the texts."""
    training = [(i, " ".join(f"w{(i + j) % 40}" for j in range(80)), None) for i in range(2000)]
    asked = documents(spark, [(0, " ".join(f"w{j % 40}" for j in range(80)), None)])
    row = maxent_lm.score_texts(asked, documents(spark, training), steps=1, n_tasks=2).first()
    assert row["score"] / row["n_tokens"] > -0.09


def test_language_model_without_training_texts(spark):
    rows = documents(spark, [(1, "some words", None)])
    row = maxent_lm.score_texts(rows, rows.limit(0), steps=1, n_tasks=1).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)


# Invented contact data; the card number passes its check, the second one does not.
PRIVATE = "Write to jo.doe@mail.example.com or call +1 (555) 010-7788, server 10.0.0.255, card 4111 1111 1111 1111, not 4111 1111 1111 1112."


def test_patterns_match_plain_regular_expressions():
    texts = [PRIVATE, "a@b", "x@y.z@w.v", "1.2.3.4.5.6.7.8 300.1.1.1", "+12 3", "@" * 50 + "a@b.c_d@e.f", "", "9" * 40]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for text in texts:
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if k == "email" or personal_data.holds(k, m.group())]
        assert personal_data.pattern_spans(text) == expected
    assert [k for k, _, _ in personal_data.pattern_spans(PRIVATE)] == ["email", "ip", "card", "phone"]


def test_a_repeated_mention_is_labelled_like_its_first():
    weights = np.zeros((personal_data.FEATURES, 5))
    agree = np.where(np.eye(5, dtype=bool), 2.0, -2.0)
    field = personal_data.SkipChainField(weights, np.zeros((5, 5)), agree)
    text = "Call +1 555 010 7788 today. " + "More words follow here. " * 5 + "Again: 15550107788 please."
    base, spans = personal_data.all_spans("Call +15550107788 today. " + text[28:], field)
    assert [k for k, _, _ in base] == ["phone"] and [k for k, _, _ in spans] == ["phone", "phone"]


HARMLESS = [
    f"{before} {number} {after}"
    for number in ("2019", "101", "10:30", "3.14", "1,250", "007", "12/24", "1999-2003", "5551234", "v2.10.3")
    for before, after in (("The year", "was warm."), ("Room", "is closed."), ("At", "the train left."), ("in", "there were many."), ("They sold", "of them, then"))
]


def test_harmless_numbers_get_no_label():
    """Alone, and in one text with contact data whose parts are numbers as well."""
    field = personal_data.SkipChainField.fit([PRIVATE, *HARMLESS[::3], PRIVATE + " " + " ".join(HARMLESS[:9])])
    assert len(HARMLESS) == 50
    for text in [*HARMLESS, " ".join(HARMLESS), PRIVATE + " In 4111 the 555 and 7788 rode 10.0 miles, twice. " + " ".join(HARMLESS)]:
        base, spans = personal_data.all_spans(text, field)
        assert spans == sorted(base, key=lambda s: (personal_data.KINDS.index(s[0]), s[1]))


def test_all_mentions_of_an_entity_are_found_however_many_and_far_apart():
    text = "Call +1 (555) 010-7788. " + "Then 1-555-010-7788, and 12 others. " * 40 + "word " * 5000 + "Or 15550107788!"
    field = personal_data.SkipChainField.fit([PRIVATE + " " + h for h in HARMLESS] + HARMLESS)
    _, spans = personal_data.all_spans(text, field)
    assert [k for k, _, _ in spans] == ["phone"] * 42


def test_masking_keeps_rows_and_columns(spark):
    rows = documents(spark, [(1, PRIVATE, "en"), (2, None, "en"), (3, "", None), (4, "clean text 42", "en"), (4, "1" * 50_000, "en")])
    field = personal_data.learn_field(rows)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(rows, field).collect()}
    assert (found[1]["n_email"], found[1]["n_ip"], found[1]["n_card"], found[1]["n_phone"]) == (1, 1, 1, 1)
    assert found[2]["base_sha256"] == found[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    masked = personal_data.mask_personal_data(rows, field)
    assert masked.columns == rows.columns and masked.count() == 5
    texts = {r["doc_id"]: r["text"] for r in masked.where("doc_id < 4").collect()}
    assert "<email>" in texts[1] and "jo.doe" not in texts[1] and texts[2] is None and texts[3] == ""


def test_branches_looked_up_together_or_alone_teach_the_same(monkeypatch):
    """Bit by bit, for texts of any length, and as a plain walk from the leaf up finds it."""
    draw, n_words, end = np.random.default_rng(4), 300, 299
    texts = [np.r_[draw.zipf(1.3, n) % end, end].astype("i4") for n in (0, 1, 2, 700, 5000)]
    found = []
    for at_once in (1, 900, 1 << 17):
        monkeypatch.setattr(maxent_lm, "BRANCHES", at_once)
        model = maxent_lm.BranchModel(1 + np.arange(n_words)[::-1] ** 2.0, np.arange(n_words) % 7, end, 1 << 12)
        model.learn(texts)
        logs = [model.log_odds(t) for t in (*texts, np.zeros(0, "i4"), np.concatenate(texts))]
        assert np.array_equal(np.concatenate(logs[:5]), logs[6]) and len(logs[5]) == 0
        found.append((model.weights.tobytes(), logs[6].tobytes()))
    assert len({*found}) == 1 and model.weights.any()
    text, parts = texts[3], np.split(model.weights, maxent_lm.PARTS)
    hashed, shift = model.features(text), 33 - len(parts[0]).bit_length()
    for i in range(0, len(text), 50):
        link, log = int(model.leaves[text[i]]), 0.0
        while link >= 0:
            fork = link >> 1
            cells = [((int(h) + fork * 2654435769) % 2**32) >> shift for h in hashed[:, i]]
            odds = float(model.odds[fork]) + sum(float(p[c]) for p, c in zip(parts, cells))
            log -= np.log1p(np.exp(-odds if link & 1 else odds))
            link = int(model.forks[fork])
        assert logs[3][i] == pytest.approx(log, rel=1e-4)
