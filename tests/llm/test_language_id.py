"""The byte network: its gradients, and its accuracy on texts it has not seen."""

import random

import numpy as np

from rosterlens.llm import language_id

#: Syllables of three invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "re"], "bb": ["st", "ung", "ø", "ver"], "cc": ["да", "не", "ко", "ла"]}


def text(language, seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(1)
    network = language_id.Network.random(["a", "b", "c"], 3, rng)
    for name in ("of_byte", "of_state", "scores", "usual"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    pieces, language = rng.integers(0, 5, (4, 7)).astype(np.int16), np.array([0, 1, 2, 1])
    pieces[1, 4:] = language_id.END

    def surprise():
        right = network.probabilities(pieces)[np.arange(4)[:, None], np.arange(7), language[:, None]]
        return -np.log(right)[pieces < language_id.END].mean()

    found = network.gradients(pieces, language)
    for weights, gradient in zip((network.of_byte, network.of_state, network.scores, network.usual), found, strict=True):
        for _ in range(12):
            at = tuple(rng.integers(0, n) for n in weights.shape)
            if weights is network.of_byte:
                at = (at[0], int(rng.integers(0, 5)), at[2])
            weights[at] += 1e-3
            up = surprise()
            weights[at] -= 2e-3
            down = surprise()
            weights[at] += 1e-3
            assert abs((up - down) / 2e-3 - gradient[at]) < 1e-3


def test_held_out_accuracy_and_odd_texts(spark):
    languages = list(SYLLABLES)
    train = [(i, text(languages[i % 3], i, 1 + i % 40), languages[i % 3]) for i in range(150)]
    train += [(900, None, "aa"), (901, "ka lo", None), (902, "123", "zz"), (903, "", "zz")]
    network = language_id.fitted(spark.createDataFrame(train, "doc_id long, text string, lang string"), documents=40)
    assert network.languages == languages
    rows = [(i, text(languages[i % 3], 1000 + i, 3 + i % 30), languages[i % 3]) for i in range(60)]
    rows += [(70, None, "und"), (71, "", "und"), (72, "12 + 3", "und"), (73, text("cc", 5, 60_000), "cc"), (73, text("cc", 5, 60_000), "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = language_id.with_language(docs, network).select("doc_id", "lang_pred", "score").collect()
    want = dict((i, lang) for i, _, lang in rows)
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == want[r.doc_id] for r in got if r.doc_id < 60) >= 57
    assert all(r.lang_pred == want[r.doc_id] for r in got if r.doc_id >= 70)


def test_without_labelled_documents(spark):
    docs = spark.createDataFrame([(1, "ka lo", None)], "doc_id long, text string, lang string")
    assert language_id.fitted(docs) is None
    assert [r.lang_pred for r in language_id.with_language(docs, None).collect()] == ["und"]
