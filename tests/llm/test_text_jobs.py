"""Every text job against a plain version of it, on small rows made up for the tests: copies,
near copies, shared passages, nulls, empty texts, repeated rows and an empty table."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from incidentflow.llm import chat, decontamination, language, near_duplicates, packing, passages, suffix_arrays, suffix_trees, token_counts, vectors, web_archive

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DRAW = random.Random(1)


def words(n):
    return [DRAW.choice("ka lo mi ne pu ra se ti vo wu é".split()) + str(DRAW.randrange(400)) for _ in range(n)]


def made_up():
    shared, base = words(70), words(120)
    texts = [" ".join(words(40) + shared + words(DRAW.randrange(60))) for _ in range(6)]
    texts += [" ".join(base)] * 3 + [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in (5, 60)]
    texts += [None, "", " \n ", "a", "No  double   spaces\n here <|endoftext|> ", "-" * 300, "-" * 200, " ".join(words(3000))]
    return [(k, t) for k, t in enumerate(texts)] + [(0, texts[0]), (None, texts[1])]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def id_of(key):
    return 1 << 60 if key is None else key


@pytest.mark.parametrize("in_words", [True, False])
def test_repeated_passages(documents, rows, in_words):
    split = [(id_of(k), (t or "").encode().split() if in_words else (t or "").encode()) for k, t in rows]
    first = {}
    for key, units in split:
        for s in range(len(units) - 49):
            window = tuple(units[s : s + 50])
            first[window] = min(first.get(window, key), key)
    expected = []
    for key, units in split:
        gone = {x for s in range(len(units) - 49) if first[tuple(units[s : s + 50])] < key for x in range(s, s + 50)}
        kept = [u for x, u in enumerate(units) if x not in gone]
        expected.append((key, len(units), len(gone), b" ".join(kept) if in_words else bytes(kept)))
    search = suffix_trees.search(50) if in_words else suffix_arrays.search(50)
    got = passages.without_repeats(documents, search).collect()
    assert sorted((id_of(r.doc_id), r.n_units, r.n_removed, bytes(r.kept)) for r in got) == sorted(expected)


def test_long_words_that_differ_count_as_different(spark):
    # The Thue-Morse sequence and its opposite, which polynomial hashes modulo 2^64 cannot tell apart.
    morse = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    rest = words(60)
    texts = [(1, " ".join([morse, *rest[:49]])), (2, " ".join([morse.translate(str.maketrans("ab", "ba")), *rest[:49]]))]
    got = passages.without_repeats(spark.createDataFrame(texts, "doc_id long, text string"), suffix_trees.search(50)).collect()
    assert [r.n_removed for r in got] == [0, 0]


def test_long_chats_fold_in_time_with_their_length():
    def event(kind, number, text):
        return {"event": kind, "message": number, "role": "user", "text": text}

    log = [event(kind, k, "x") for k in range(50_000) for kind in ("message", "delta")] + [event("regenerate", 1, ""), event("delta", 7, "y"), event("edit", 1, "z")]
    assert chat.fold(iter(log)) == [("user", "xx"), ("user", "z"), ("user", "y")]


def test_near_duplicates(documents, rows):
    sets = [frozenset(tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))) if w else frozenset() for w in ((t or "").lower().split() for _, t in rows)]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    groups = defaultdict(list)
    for k, (key, _) in enumerate(rows):
        groups[root[k]].append(key)
    expected = [(key, min((x for x in groups[root[k]] if x is not None), default=None), len(sets[k])) for k, (key, _) in enumerate(rows)]
    got = near_duplicates.near_duplicates(documents, 0.8, 4).collect()

    def order(row):
        return tuple(id_of(x) for x in row)

    assert sorted(((r.doc_id, r.component_id, r.n_shingles) for r in got), key=order) == sorted(expected, key=order)


def test_token_counts_and_packing(documents, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    lengths = sorted((id_of(k), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in rows)
    assert sorted((id_of(r.doc_id), r.n_tokens) for r in token_counts.token_counts(documents, TOKENIZER).collect()) == lengths
    pieces = packing.pack(documents, TOKENIZER, capacity=512).collect()
    assert sum(p.length for p in pieces) == sum(n + 1 for _, n in lengths)
    filled = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert max(filled.values()) <= 512
    # No two pieces over half a sequence fit together.
    least = max(-(-sum(filled.values()) // 512), sum(2 * p.length > 512 for p in pieces))
    assert len(filled) <= least + 1


def test_combinations_place_most_pieces(monkeypatch):
    lengths = np.random.default_rng(5).gamma(2, 200, 8000).astype(int) % 1024 + 1
    counts, rest = Counter(lengths.tolist()), []
    fill = packing.chosen_with_rest
    monkeypatch.setattr(packing, "chosen_with_rest", lambda chosen, left, capacity: (rest.append(sum(left.values())), fill(chosen, left, capacity))[1])
    got = packing.combinations(counts, 1024)
    assert rest[0] < 0.1 * len(lengths)
    used = Counter()
    for repeats, combination in got:
        assert sum(combination) <= 1024
        for length in combination:
            used[length] += repeats
    assert used == counts
    assert sum(repeats for repeats, _ in got) <= -(-int(lengths.sum()) // 1024) + 1


def test_language_of_held_out_texts(spark):
    # Two made-up languages that share their letters but not their syllables.
    def text(kind):
        return " ".join("".join(DRAW.choice(kind) for _ in range(3)) for _ in range(20))

    kinds = {"aa": ["ban", "tor", "eli"], "bb": ["nab", "rot", "ile"]}
    examples = spark.createDataFrame([(text(k), name) for name, k in kinds.items() for _ in range(50)], "text string, lang string")
    model = language.fit(examples)
    fresh = spark.createDataFrame([(name, text(k)) for name, k in kinds.items() for _ in range(20)] + [("und", None), ("und", "12 !")], "lang string, text string")
    assert all(r.lang == r.lang_pred and 0 <= r.lang_score <= 1 for r in language.identify(fresh, model).collect())
    assert language.fit(examples.limit(0)) is None


def test_benchmark_hits(spark):
    item = words(14)
    documents = [(1, " ".join([*words(5), *item[2:13], *words(5)]).upper()), (2, " ".join(item[:9])), (3, None), (4, "Tiny"), (4, "Tiny")]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, "tiny"), (12, None)], "item_id long, text string")
    # É stays as it is, so the test text avoids it.
    documents = [(k, t and t.replace("É", "é")) for k, t in documents]
    got = decontamination.benchmark_hits(spark.createDataFrame(documents, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.n_hit, r["items"]) for r in got) == [(1, 11, ["10"]), (2, 0, []), (3, 0, []), (4, 1, ["11"]), (4, 1, ["11"])]


def test_archives_read_back(spark, tmp_path):
    mark = "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "u", "same"), (2, None, "same"), (3, "ü\n", mark * 3), (4, "u", "é" * 900_000), (5, "u", None), (None, "u", "x\r\n\r\n")]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    got = {r.page_id: r for r in web_archive.record_summaries(web_archive.read_archives(spark, str(tmp_path / "archive"))).collect()}
    assert {k: r.payload_bytes for k, r in got.items()} == {k: len((t or "").encode()) for k, _, t in pages}
    assert all(r.intact for r in got.values())
    assert [(k, r.refers_to) for k, r in got.items() if r.record_type == "revisit"] == [(1, 2)]


def test_chat_marks_come_back_and_events_fold():
    # Made-up turns that look like the template's own marks.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "[\\INST] <s><\\/s>"), (None, "<<SYS>>"), ("-", ""), ("odd role]", "[/TURN]")]
    formatted, spans = chat.render(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in spans] == [turns[1][1]]

    def event(kind, number, text):
        return {"event": kind, "message": number, "role": "user", "text": text}

    log = [event("message", 1, "a"), event("delta", 1, "b"), event("message", 2, "c"), event("regenerate", 1, ""), event("delta", 1, "d")]
    assert chat.fold(iter(log)) == [("user", "d")]


def test_similar_vectors(spark):
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [2.0, 0.1]), (3, 0, [0.0, 1.0]), (4, 1, [1.0, 0.0]), (5, None, [1.0, 0.0]), (6, 0, [0.0, 0.0]), (7, 0, None), (8, 0, [1.0, None]), (9, 0, [1.0, 0.0])]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(k, 2 if k in (1, 2, 9) else 0, 1 if k in (1, 2, 9) else k) for k in range(1, 10)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, TOKENIZER).count() == 0
    assert token_counts.token_counts(none, TOKENIZER).count() == 0
    assert passages.without_repeats(none, suffix_arrays.search()).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


@pytest.mark.parametrize("most", [4096, 25])
def test_near_misses_of_a_family_do_not_leave_their_group_in_pairs(spark, monkeypatch, most):
    # Any two texts have 300 of 390 words in common, but for the last two, which are nearly equal.
    common = [f"all{n}" for n in range(300)]
    texts = [" ".join([*common, *(f"own{k}x{n}" for n in range(45))]) for k in range(60)]
    texts.append(f"{texts[-1]} end")
    pairs = []

    def counted(df, *job):
        made = stored(df, *job)
        pairs.append(made.count() if made.columns == ["a", "b"] else 0)
        return made

    stored = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", counted)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", most)
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.8, 1).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: min(k, 59) for k in range(61)}
    assert sum(pairs) <= 5 * len(texts)


def test_near_duplicates_in_thousands_of_input_partitions(spark):
    documents = spark.range(0, 2100, 1, 2100).where("id > 2090").selectExpr("id as doc_id", "concat('the same words in pair ', id div 2) as text")
    got = near_duplicates.near_duplicates(documents).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(k, max(2091, k // 2 * 2)) for k in range(2091, 2100)]
