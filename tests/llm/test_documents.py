"""Document operators against plain versions on small rows made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rowsift.llm import (chat_format, exact_dedup, fingerprints, language_id, licence_scan, line_dedup, mixing,
                         near_dedup, packing, token_files)
from rowsift.llm.word_encoder import ID_TYPE, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, piece string, row string, count string"
WORDS = {"en": "the house of rain and stone with many small birds under water".split(),
         "de": "das haus und der regen über kleine vögel unter dem wasser steht".split()}


def prose(seed: int, lang: str = "en", n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "s", "er"]) for _ in range(n))


def table(spark, rows):
    """Rows of (doc_id, text, lang, source); the other columns clash with names used inside."""
    return spark.createDataFrame([(*r, 1, "x", "y", None) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    base = prose(1)
    near = base.split()
    near[60] = "changed"
    return [(1, base, "en", "a"), (2, " ".join(near), "en", "a"), (3, base.replace(" ", "\n"), "en", "b"),
            (4, prose(2), "en", None), (4, prose(2), "en", None), (5, None, None, None), (6, "", "en", "a"),
            (None, prose(3), "en", "a"), (7, "one", "de", "b"), (8, prose(4, "de", 6000), "de", "b"), (9, " \t", "de", "b")]


def test_exact_duplicates(spark, odd_rows):
    rows = exact_dedup.exact_duplicates(table(spark, odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[3].keep_id, by_id[3].group_size, by_id[1].kept) == (1, 2, True)
    assert {r.keep_id for r in rows if r.doc_id in (5, 6, 9)} == {9}  # blanks only: the longest stays
    assert sorted(r.kept for r in rows if r.doc_id == 4) == [False, True]
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_exact_duplicates_merge_over_many_runs(spark):
    docs = table(spark, [(i, str(i % 7), "en", "a") for i in range(300)]).repartition(20)
    rows = exact_dedup.exact_duplicates(docs, fan_in=2).collect()
    assert {(r.keep_id, r.group_size) for r in rows} == {(i, len(range(i, 300, 7))) for i in range(7)}


def test_near_duplicates(spark, odd_rows):
    rows = near_dedup.near_duplicates(table(spark, odd_rows)).collect()
    groups = {r.doc_id: r.group_id for r in rows if r.doc_id is not None}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == 4 and groups[7] == 7
    assert groups[5] == groups[6] == groups[9] == 5
    assert sum(r.kept for r in rows) == len({(r.group_id) for r in rows})
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_edited_copies_meet_through_their_original(spark):
    draw = random.Random(3)
    original = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(120):
        copy = original.copy()
        for at in draw.sample(range(5, 195), 4):
            copy[at] = f"x{i}"
        texts.append(" ".join(copy))
    texts.insert(60, " ".join(original))
    prints = [near_dedup.shingles(t) for t in texts]
    alike = sum(near_dedup.alignment_similarity(prints[60], p) >= 0.8 for p in prints)
    rows = near_dedup.near_duplicates(table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert alike > 100 and next(r.group_size for r in rows if r.doc_id == 60) >= alike


def changed_copy(words: list[str], mark: str, at: list[int]) -> str:
    return " ".join(f"{mark}{i}" if i in at else word for i, word in enumerate(words))


def test_copies_that_differ_are_not_all_compared_with_each_other(spark, monkeypatch):
    # Made-up copies that are alike neither their original nor each other, but for the last two.
    draw, compared, alike = random.Random(3), [], near_dedup._alike
    original = [f"w{i}" for i in range(200)]
    texts = [" ".join(original)] + [changed_copy(original, f"x{i}-", draw.sample(range(5, 195), 8)) for i in range(200)]
    texts += [changed_copy(original, "y", list(range(10, 190, 22))), changed_copy(original, "y", list(range(10, 180, 22)))]

    def counted(pairs, *args):
        compared.append(pairs.count())
        return alike(pairs, *args)

    monkeypatch.setattr(near_dedup, "_alike", counted)
    rows = near_dedup.near_duplicates(table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    prints = [near_dedup.shingles(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if near_dedup.alignment_similarity(prints[i], prints[j]) >= 0.8]
    groups = {r.doc_id: r.group_id for r in rows}
    assert (201, 202) in links and all(groups[i] == groups[j] for i, j in links)
    assert sum(compared) < 5 * len(texts)


def test_alike_texts_meet_in_a_rare_passage(spark):
    # Made-up copies with changed words and without some of their first or last ones.
    draw, texts = random.Random(7), []
    for n in (13, 40, 120, 200):
        words = [f"w{n}-{i % 30}" for i in range(n)]
        for _ in range(150):
            first, changes = draw.choice([0, 0, n // 16]), draw.sample(range(n), draw.randint(0, 1 + n // 200))
            texts.append(changed_copy(words, draw.choice("xyz"), changes).split()[first:n - draw.choice([0, 0, n // 12])])
    texts = sorted({" ".join(t) for t in texts})
    passages = near_dedup._rare_passages(spark.createDataFrame(list(enumerate(texts)), "row long, text string"), 0.8).collect()
    met = {row: (set(), set()) for row in range(len(texts))}
    for r in passages:
        met[r.row][0].add(r.passage)
        if not r.longer:
            met[r.row][1].add(r.passage)
    prints = [near_dedup.shingles(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if near_dedup.alignment_similarity(prints[i], prints[j]) >= 0.8]
    assert len(links) > 300 and all(met[i][0] & met[j][1] or met[i][1] & met[j][0] for i, j in links)


def test_near_duplicates_send_no_table_to_the_driver(spark, odd_rows, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def recorded(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    found = near_dedup.near_duplicates(table(spark, odd_rows))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) > 5
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_short_texts_share_a_sketch_with_their_near_copies():
    words = [f"w{i}" for i in range(30)]
    for n in range(8, 16):
        for longer in range(n + 1, 20):
            for first in {0, longer - n}:
                a, b = (near_dedup.shingles(" ".join(w)) for w in (words[first:first + n], words[:longer]))
                if near_dedup.alignment_similarity(a, b) >= 0.8:
                    assert np.intersect1d(near_dedup.order_sketches(a), near_dedup.order_sketches(b)).size, (n, longer)
    assert near_dedup.order_sketches(near_dedup.shingles("")).size == 1


def test_alignment_counts_shingles_in_order():
    a = near_dedup.shingles("a b c d e f g h i j")
    assert near_dedup.alignment_similarity(a, a) == 1
    assert near_dedup.alignment_similarity(a, a[::-1].copy()) < 0.2
    assert near_dedup.alignment_similarity(a, near_dedup.shingles("a b c d e f g h i x")) == 5 / 7


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library_and_files_round_trip(spark, odd_rows, name, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    rows = [*odd_rows, (10, "It's  <|endoftext|> two\n\n lines, É ", "en", "a")]
    expected = sorted((r[0] or -1, tuple(library.encode(r[1] or "", add_special_tokens=False).ids) + (0,)) for r in rows)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(table(spark, rows), path, tokenizer_file(name))
    read = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    found = [(r.doc_id or -1, tuple(np.frombuffer(r.ids, ID_TYPE).tolist())) for r in read]
    assert sorted(found) == expected and [d for d, _ in found] == sorted(d for d, _ in found)
    assert [r.start for r in read] == np.cumsum([0, *(len(i) for _, i in found)])[:-1].tolist()
    assert packing.token_pieces(table(spark, rows), tokenizer_file(name)).agg(F.sum("length")).first()[0] == \
        sum(len(i) for _, i in expected)


def test_code_lengths_are_a_full_code_within_the_limit():
    counts = np.array([2 ** min(i, 40) for i in range(50)])
    bits = token_files.code_lengths(counts, 8)
    assert bits.max() <= 8 and sum(2.0 ** -bits) == 1 and (np.diff(bits) <= 0).all()
    assert token_files.code_lengths(np.array([1, 1, 2, 4]), 20).tolist() == [3, 3, 2, 1]


def test_packing_fills_sequences(spark):
    draw = random.Random(5)
    pieces = [(i, 0, draw.choice([7, draw.randint(1, 100)])) for i in range(3000)]
    rows = packing.pack_best_fit(spark.createDataFrame(pieces, "doc_id long, piece int, length long"), 100).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert len(rows) == 3000 and max(ends.values()) <= 100
    assert len(ends) <= 1.01 * sum(n for _, _, n in pieces) / 100 + 1
    assert packing.pack_best_fit(spark.createDataFrame([], "doc_id long, piece int, length long")).count() == 0


def test_language_of_held_out_texts(spark):
    train = table(spark, [(i, prose(i, lang), lang, "a") for i in range(200) for lang in WORDS])
    models = language_id.fit_language_models(train)
    # The third text is random letters, made up as one that no model fits.
    new = [(1, prose(900, "de", 30), None, None), (2, prose(901, "en", 30), None, None), (3, "xqzjk vwpqx " * 30, None, None),
           (4, None, None, None), (5, "12 !", None, None)]
    found = {r.doc_id: r for r in language_id.predict_language(table(spark, new), models).collect()}
    assert (found[1].lang_pred, found[2].lang_pred) == ("de", "en") and found[1].accepted and found[2].accepted
    assert not found[3].accepted and found[4].lang_pred == found[5].lang_pred == "und"
    nothing = language_id.fit_language_models(table(spark, []))
    assert {r.lang_pred for r in language_id.predict_language(table(spark, new), nothing).collect()} == {"und"}


def test_language_with_one_text_copied_many_times_is_learned(spark):
    rows = [(i, prose(i, lang), lang, "a") for i in range(100) for lang in WORDS]
    copies = table(spark, [(0, prose(0, "de"), "de", "a")]).withColumn("text", F.explode(F.array_repeat("text", 100_000)))
    models = language_id.fit_language_models(table(spark, rows).unionByName(copies), rows_per_language=50)
    assert models.languages == ["de", "en"]


def test_mixture_meets_its_targets(spark):
    rows = [(i, prose(i, n=50), "en" if i % 3 else "de", "hot" if i % 10 else "rare") for i in range(2000)]
    targets = {"source": {"hot": 3.0, "rare": 1.0}, "lang": {"en": 1.0, "de": 1.0}}
    found = mixing.mix_documents(table(spark, rows), share=0.2, targets=targets).toPandas()
    expected = found.probability * found.n_tokens
    assert abs(expected.sum() / found.n_tokens.sum() - 0.2) < 0.01
    assert abs(expected[found.source == "rare"].sum() / expected.sum() - 0.25) < 0.01
    assert abs(expected[found.lang == "de"].sum() / expected.sum() - 0.5) < 0.01
    assert abs(found.sampled.mean() - found.probability.mean()) < 0.05
    assert mixing.mix_documents(table(spark, [])).count() == 0


def test_mixture_near_its_targets_keeps_nearly_all(spark):
    rows = [(i, prose(i, n=50), "en", "a" if i % 2 else "b") for i in range(400)]
    targets = {"source": {"a": 0.45, "b": 0.55}}
    found = mixing.mix_documents(table(spark, rows), share=None, targets=targets).toPandas().groupby("source").probability.mean()
    assert abs(found["b"] - 1) < 0.01 and abs(found["a"] - 45 / 55) < 0.01
    assert mixing.mix_documents(table(spark, []), share=None).count() == 0


def test_mixture_keeps_a_row_for_each_odd_row(spark, odd_rows):
    assert mixing.mix_documents(table(spark, odd_rows)).count() == len(odd_rows)


def test_fingerprints(spark, odd_rows):
    docs = table(spark, odd_rows)
    marked = fingerprints.add_hashes(docs, fingerprints.build_lexicon(docs, 0.0, 1.0)).collect()
    prints = {r.doc_id: r.hashes for r in marked}
    assert prints[1] == prints[3] and prints[5] == prints[6] and prints[1] != prints[2] and prints[7] != prints[6]
    same = sum(a == b for a, b in zip(prints[1], prints[2]) if a or b)
    assert same > sum(a == b for a, b in zip(prints[1], prints[8]) if a or b)


def test_repeated_lines(spark):
    docs = table(spark, [(1, "a b c d\nfirst line here", "", ""), (2, "a b x d\n\na b c\nd c", None, None),
                         (3, "b a c d\nq r s t", None, None), (4, None, None, None), (5, "d c", None, None)])
    found = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.distance) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(2, 0): (1, 0, 2), (2, 2): (1, 0, 1), (3, 0): (1, 0, 2), (5, 0): (2, 3, 0)}
    assert line_dedup.repeated_lines(table(spark, [])).count() == 0
    blanks = [(1, "one line here\r\n\r\n \t\r\none line here", "", ""), (2, "\r\n", None, None)]
    assert [(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(table(spark, blanks)).collect()] == [(1, 3)]


def test_lines_that_are_alike_share_a_third():
    # Short made-up lines over few words, so that many differ by a word left out, changed or moved.
    draw = random.Random(3)
    lines = [" ".join(draw.choices("abc", k=draw.randint(1, 10))) for _ in range(500)]
    lines += [" ".join(words[:i] + words[i + 1:j] + ["x"] + words[j:]) for words in [list("abcdefghijklmnopq"[:n]) for n in range(2, 17)]
              for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
    lines = sorted({*lines, *(" ".join("abcdefghijklmnopq"[:n]) for n in range(2, 17))})
    for least in (1, 3, 5):
        keys = [set(line_dedup.deletion_keys(line, least).tolist()) for line in lines]
        thirds = [set() for _ in lines]
        for i, key in zip(*line_dedup.third_keys(lines, least)):
            thirds[i].add(int(key))
        assert all(thirds[a] & thirds[b] for a, b in combinations(range(len(lines)), 2) if keys[a] & keys[b])


def test_only_lines_that_share_words_get_keys(spark, monkeypatch):
    # Keys for a word left out take far more room than the text, so lines like no other must get none.
    lines = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(50)]
    docs = table(spark, [(i, line, None, None) for i, line in enumerate([*lines, lines[7] + " more"])])
    asked = spark.sparkContext.accumulator(0)
    keys = line_dedup.deletion_keys

    def counted(line, least_words):
        asked.add(1)
        return keys(line, least_words)

    monkeypatch.setattr(line_dedup, "deletion_keys", counted)
    assert [(r.doc_id, r.first_doc_id, r.distance) for r in line_dedup.repeated_lines(docs).collect()] == [(50, 7, 1)]
    assert asked.value <= 2


def test_licence_notices(spark):
    text = "Some words. Licensed under the Apache Licence, Version 2.0! released under the MIT license"
    rows = licence_scan.scan_licences(table(spark, [(1, text, "", ""), (2, None, "", ""), (3, "the license", "", "")])).collect()
    assert [(r.doc_id, r.licence) for r in rows] == [(1, "Apache-2.0"), (1, "MIT")]
    assert rows[0].coverage == 7 / 8 and text[rows[1].start:rows[1].end] == "released under the MIT license"


def test_licence_texts_and_headers():
    index = licence_scan.NoticeIndex(licence_scan.NOTICES, 0.8)
    for name, texts in licence_scan.NOTICES.items():
        for text in texts:
            assert [hit[:2] for hit in index.scan(f"Some words. {text} More words.", 0.8)] == [(name, 1.0)]


def test_licence_notices_with_changed_words_are_tried():
    index = licence_scan.NoticeIndex(licence_scan.NOTICES, 0.8)
    notices = [(name, licence_scan._WORD.findall(texts[0])) for name, texts in licence_scan.NOTICES.items() if len(texts[0]) < 100]
    for name, words in notices:
        for changed in combinations(range(len(words)), min(2, len(words) // 5)):
            text = " ".join("other" if i in changed else word for i, word in enumerate(words))
            assert index.scan(text, 0.8), (name, text)


def test_chats_are_repaired_alike_in_any_stretches(spark):
    # Conversations made up for the test, with turns that break the order of roles.
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "d"), (None, None, None, None)]
    turns += [(3, i, random.Random(i).choice(["user", "assistant", "tool"]), str(i)) for i in range(60)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")

    def texts(stretch):
        rows = chat_format.repair_chats(turns, stretch).collect()
        out = {}
        for r in sorted(rows, key=lambda r: (r.conv_id or 0, r.position)):
            out[r.conv_id] = out.get(r.conv_id, "") + r.rendered
        return out, len(rows)

    whole, n = texts(1000)
    assert n == 65 and whole[1] == "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert whole[2].startswith("<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nd")
    assert texts(7)[0].keys() == whole.keys()


