"""Text operators against brute force, the tokenizer libraries and exact round trips."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from adlens.llm import (
    contamination,
    fingerprints,
    line_chunks,
    near_duplicates,
    pieces,
    quotations,
    range_coder,
    repeated_spans,
    token_counts,
    token_files,
    toxicity,
)
from adlens.llm.words import WHITE_SPACE, WordHasher, row_slices
from adlens.session import new_run_folder, work_root
from pyspark.sql import functions as F


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_pieces_equal_the_library_and_decode_back(documents, texts, no_documents):
    from sentencepiece import SentencePieceProcessor

    model = path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    coded = documents.select("doc_id", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    got = by_id(coded.withColumn("back", pieces.decode_pieces(F.col("ids"), model)))
    for i, text in enumerate(texts):
        ids = library.encode(text or "") + [library.eos_id()]
        assert (got[i].ids, got[i].back) == (ids, library.decode(ids))
    assert no_documents.select(pieces.encode_pieces(F.col("text"), model)).count() == 0


@pytest.mark.parametrize("chunk", [80, 1 << 15])
def test_token_counts_equal_the_library(documents, texts, chunk):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    count = token_counts.count_tokens(F.col("text"), path("byte_bpe_50k.json"), chunk, 5)
    got = by_id(documents.select("doc_id", count.alias("n")))
    assert [got[i].n for i in range(len(texts))] == [len(library.encode(t or "")) for t in texts]


def test_new_words_are_counted_in_small_batches():
    counter = token_counts.TokenCounter(Path(path("byte_bpe_50k.json")).read_text(encoding="utf-8"))
    library, batches = counter.library, []

    class Recorder:
        encode = library.encode

        def encode_batch_fast(self, units, **options):
            batches.append(len(units))
            return library.encode_batch_fast(units, **options)

    counter.library = Recorder()
    texts = [" ".join(f"w{i}" for i in range(at, at + 2_500)) for at in range(0, 25_000, 2_500)]
    assert counter.count(texts) == [len(library.encode(t)) for t in texts]
    assert len(batches) > 1 and max(batches) <= 10_000


def test_word_tokenizer_equals_the_library_on_odd_and_long_words():
    from tokenizers import Tokenizer

    spec = Path(path("word_bpe_49k.json")).read_text(encoding="utf-8")
    library, words = Tokenizer.from_str(spec), token_files.WordTokenizer(spec)
    rng = np.random.default_rng(4)
    odd = ["".join(rng.choice(list("abXY012 \n\t'sé́日+/=.<|>\x01"), 200)) for _ in range(300)]
    long = "".join(rng.choice(list("abcXYZ0123456789+/"), 300_000))
    texts = [None, "", "x<|endoftext|>y", long, "it's 5's \x01 a\x01", *odd]
    ids = [np.frombuffer(found, np.uint16).tolist() for found in words.encode(texts)]
    assert ids == [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert long not in words.words


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(7)
    for ids in (np.zeros(0, int), np.array([65_534]), rng.integers(0, 65_535, 5_000), np.tile(rng.integers(0, 900, 70), 90)):
        data, sizes, sums = range_coder.encode(ids)
        assert (range_coder.decode(data, sizes, sums, len(ids)) == ids).all()
    assert len(data) < len(ids)  # repeats cost less than half a plain 16-bit id
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(bytes([data[0] ^ 1]) + data[1:], sizes, sums, len(ids))


def test_token_files_hold_the_library_ids_in_order(spark, documents, texts, no_documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for df, kept in ((documents, texts), (no_documents, [])):
        folder = new_run_folder(spark, "test-token-files")
        token_files.write_token_files(df, folder, path("word_bpe_49k.json"), end_id=1)
        got, start = by_id(token_files.read_token_files(spark, folder)), 0
        assert len(got) == len(kept)
        for i, text in enumerate(kept):
            ids = library.encode(text or "", add_special_tokens=False).ids + [1]
            assert (got[i].start, got[i].n_tokens, got[i].ids) == (start, len(ids), ids)
            start += len(ids)


def test_repeated_strings_equal_brute_force(documents, texts, no_documents):
    got, seen = by_id(repeated_spans.remove_repeated_strings(documents)), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        assert bytes(got[i].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert got[i].n_removed == sum(gone)
    assert repeated_spans.remove_repeated_strings(no_documents).count() == 0


def test_near_duplicates_equal_brute_force(documents, texts, no_documents):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    groups = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                groups = [min(groups[i], groups[j]) if g in (groups[i], groups[j]) else g for g in groups]
    got = by_id(near_duplicates.near_duplicate_groups(documents))
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_near_duplicates_need_one_python_worker_for_each_task(documents):
    flags = near_duplicates._flags_of(documents.select(F.col("doc_id").alias("node")), documents.select("doc_id", "text"))
    assert flags._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_rows_are_taken_by_bytes_and_by_number():
    column = pa.array(["ab", None, "", "abcdef", "a", "b"])
    assert list(row_slices(column, 4)) == [(0, 3), (3, 4), (4, 6)]
    assert list(row_slices(column, 4, 2)) == [(0, 2), (2, 3), (3, 4), (4, 6)]


def test_contamination_equals_brute_force(spark, documents, texts, no_documents):
    items = [(1, texts[6][30:400]), (2, "One"), (3, None), (4, "never seen anywhere"), (1, texts[6][30:400])]
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)) for t in texts]
    wanted = []
    for text in words:
        hit, found = set(), set()
        for name, item in items:
            item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(item))
            n = min(13, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            for at in range(len(text)):
                if tuple(text[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    found.add(str(name))
        wanted.append((len(text), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = by_id(contamination.find_contamination(documents, benchmark))
    assert [tuple(got[i])[1:] for i in range(len(texts))] == wanted
    assert contamination.find_contamination(no_documents, benchmark).count() == 0
    assert contamination.find_contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_line_chunks_go_but_first_ones_stay(documents, texts, no_documents):
    got, seen = {r.document.doc_id: r for r in line_chunks.remove_repeated_chunks(documents).collect()}, set()
    for i, text in enumerate(texts):
        lines, gone = (text or "").split("\n"), set()
        for at, pair in enumerate(zip(lines, lines[1:], strict=False)):
            if pair in seen and "".join(pair).strip():
                gone |= {at, at + 1}
            seen.add(pair)
        assert got[i].document.text == (text and "\n".join(x for at, x in enumerate(lines) if at not in gone))
        assert got[i].n_removed == len(gone)
    assert got[10].n_removed == 12 and got[9].n_removed == 0 and got[10].document.text == "another start"
    assert line_chunks.remove_repeated_chunks(no_documents).count() == 0


def test_a_new_line_moves_only_the_boundaries_beside_it(spark):
    lines = [f"line {n}" for n in range(400)]
    rows = [(0, lines), (1, [*lines[:50], "new", *lines[50:]])]
    marks = F.transform("lines", lambda line: F.xxhash64(line))
    df = spark.createDataFrame(rows, "id int, lines array<string>").select("id", line_chunks.cut_chunks(marks).alias("chunks"))
    before, after = (r.chunks for r in df.orderBy("id").collect())
    assert len(before) > 40
    assert len({c.mark for c in before} - {c.mark for c in after}) <= 2


def test_planted_passages_of_any_length_are_removed(spark):
    # Made-up documents: each later one has a passage of the first between lines of its own.
    source = [f"line {n} of the source" for n in range(40)]
    rows, want = [(0, "\n".join(source))], {0: "\n".join(source)}
    for i in range(1, 121):
        length, at = 2 + i % 4, i * 7 % 35
        before, after = [f"{i} before {n}" for n in range(i % 3)], [f"{i} after {n}" for n in range(2)]
        rows.append((i, "\n".join(before + source[at : at + length] + after)))
        want[i] = "\n".join(before + after)
    df = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    assert {r.document.doc_id: r.document.text for r in line_chunks.remove_repeated_chunks(df).collect()} == want


def test_exact_copies_leave_no_fragments(spark):
    # Made-up documents of one to nine lines, some with blank lines, each followed by two copies.
    texts = [("\n\n\n\n" if i % 3 == 2 else "\n").join(f"{i} says {n}" for n in range(1 + i % 9)) for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts * 3)), "doc_id int, text string").repartition(3)
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, df, "").collect()}
    assert left == {i: text for i, text in enumerate(texts * 3) if i < 60 or "\n" not in text}


def test_fingerprints_estimate_weighted_similarity(documents, texts, no_documents):
    got = by_id(fingerprints.edited_fingerprints(documents))
    assert got[6].fingerprint == got[7].fingerprint and got[6].near_next == 1.0
    assert got[0].fingerprint == got[1].fingerprint and got[0].n_chars == 0
    a, b = Counter(texts[7].split()), Counter(texts[8].split())
    assert abs(got[7].near_next - sum((a & b).values()) / sum((a | b).values())) < 0.25
    assert len(got) == len(texts) and fingerprints.edited_fingerprints(no_documents).count() == 0


def test_clauses_weigh_more_with_a_target_and_less_when_taken_back(spark):
    scorer = toxicity.ClauseScorer(["dolt"])  # a made-up list of insults
    weigh = scorer.score
    assert weigh("you dolt") > weigh("dolt") > weigh("not a dolt") == weigh("she said dolt") > weigh("")
    assert weigh("I will hurt you") > 0 == weigh("it may hurt") == weigh(None)
    assert all(weigh(threat) > 0 for threat in ("I am killing you", "he destroyed you", "ich töte dich", "je vous tuerai"))
    rows = [(i, f"some plain words {'dolts' if i % 4 == 0 else 'here'} {i}", int(i % 4 == 0)) for i in range(80)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    new = spark.createDataFrame([("what dolts",), ("what a day",), (None,)], "text string")
    assert [r[0] >= 0.5 for r in new.select(model.score(F.col("text"))).collect()] == [True, False, False]


def test_conversations_are_rebuilt_from_nested_quotes(spark):
    rows = [  # made-up mail
        (1, 1, "Shall we meet?"),
        (2, 2, "Yes, at noon.\n> Shall we  meet?"),
        (3, 3, "> Yes, at noon.\n> > Shall we meet?\nFine."),
        (4, 4, "Unrelated"),
        (5, 5, None),
    ]
    df = spark.createDataFrame(rows, "message_id int, sent_at int, text string")
    got = sorted(tuple(r) for r in quotations.rebuild_conversations(df).collect())
    assert got == [(1, 1, 1, None, "Shall we meet?"), (1, 2, 2, 1, "Yes, at noon."), (1, 3, 3, 2, "Fine."),
                   (4, 1, 4, None, "Unrelated"), (5, 1, 5, None, None)]
    assert quotations.rebuild_conversations(df.limit(0)).count() == 0


def test_common_passages_are_answered_by_the_latest_message_before(spark):
    # Made-up mail: every message says the same and quotes the same.
    rows = [(i, i, "Thanks!" if i == 0 else "Thanks!\n> Thanks!") for i in range(400)]
    df = spark.createDataFrame(rows, "message_id int, sent_at int, text string").repartition(5)
    got = {r.message_id: r for r in quotations.rebuild_conversations(df).collect()}
    assert [got[i].reply_to for i in range(400)] == [None, *range(399)]
    assert {r.conversation_id for r in got.values()} == {0}


def test_common_replies_stay_in_the_thread_they_quote(spark):
    # Made-up mail: the threads differ only in their first and last messages, and are sent side by side.
    rows = []
    for n in range(30):
        turns = [f"question {n}", "Yes.", "Thanks!", f"bye {n}"]
        for t, text in enumerate(turns):
            quoted = [f"{'>' * back} {turns[t - back]}" for back in range(1, t + 1)]
            rows.append((n * 10 + t, t, "\n".join([text, *quoted])))
    df = spark.createDataFrame(rows, "message_id int, sent_at int, text string").repartition(5)
    got = {r.message_id: r for r in quotations.rebuild_conversations(df).collect()}
    assert {i: (r.conversation_id, r.turn, r.reply_to) for i, r in got.items()} == {
        n * 10 + t: (n * 10, t + 1, n * 10 + t - 1 if t else None) for n in range(30) for t in range(4)
    }


def test_loosely_alike_copies_are_grouped_as_by_brute_force(spark):
    # Made-up copies of one text, each with its own share of changed words.
    rng, base = np.random.default_rng(3), [f"w{i}" for i in range(150)]
    texts = []
    for i in range(120):
        changed = set(rng.choice(150, rng.integers(0, 14), replace=False).tolist())
        texts.append([f"{w}x{i}" if at in changed else w for at, w in enumerate(base)])
    sets = [{tuple(t[i : i + 5]) for i in range(146)} for t in texts]
    groups = list(range(120))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                groups = [min(groups[i], groups[j]) if g in (groups[i], groups[j]) else g for g in groups]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    got = by_id(near_duplicates.near_duplicate_groups(df))
    assert len(set(groups)) > 5
    assert [got[i].component_id for i in range(120)] == groups


def peak_bytes(work) -> int:
    """The most memory that was in use at once while ``work`` ran."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hashing_words_takes_little_memory():
    data = np.frombuffer(b"some words " * 200_000, np.uint8)
    assert peak_bytes(lambda: WordHasher(WHITE_SPACE).words(data, np.array([0, len(data)]))) < 12 * len(data)


def test_cutting_runs_takes_little_memory():
    data = np.random.default_rng(1).integers(97, 123, 2_000_000, np.uint8)

    def cut():
        for _ in repeated_spans._Runs(50).find(data, np.array([0, len(data)])):
            pass

    assert peak_bytes(cut) < 8 * len(data)


def test_groups_are_only_joined_where_links_were_found(spark):
    # Made-up texts that share no words.
    df = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(6)], "doc_id int, text string")
    folders = Path(work_root(spark)) / "near-duplicates"
    before = set(folders.glob("*"))
    assert all(r.kept for r in near_duplicates.near_duplicate_groups(df).collect())
    (folder,) = set(folders.glob("*")) - before
    assert not list(folder.glob("groups*"))
