import gzip
import random
import time
import zlib

import pytest
from pyspark.sql import functions as F

from cinerank.llm import classifier, decontaminate, lattice, rules, toxicity, warc
from cinerank.llm.jobs import held_out, tokenizer_json
from tests.llm import brute


def test_base_scores_and_counts_equal_counting_words(spark):
    rows = [(i, t) for i, t in brute.corpus(8)]
    found = lattice.score_documents(brute.table(spark, rows), tokenizer_json(), held_out(10, 0)).collect()
    held = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 10 == 0}
    expected = brute.word_base(rows, held.__contains__)
    assert len(found) == len(rows)
    for r in found:
        n, known, train, base = expected[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, n, known, train)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert -1e6 < r.score < 0


def test_lattice_sums_over_all_segmentations():
    model = lattice.Lattice([" a", "a", " ", "ab", "b", " ab"], [-1.0, -2.0, -3.0, -1.5, -2.5, -4.0])

    def segmentations(text):
        return [0.0] if not text else [score + rest for piece, score in zip(model.pieces, model.scores)
                                       if text.startswith(piece) for rest in segmentations(text[len(piece):])]

    import math
    for word in ("ab", "aab", "b", "abab"):
        total = math.log(sum(map(math.exp, segmentations(" " + word))))
        assert model.log_probability(word.encode()) == pytest.approx(total)


def test_rule_statistics_equal_plain_counting(spark):
    rng = random.Random(4)
    texts = [t for _, t in brute.corpus(3)] + [
        "a b c d e f g h " * 3, "x|y # a $\n\nsame line here\nsame line here\n \t\nlast &", "é ü z\x0bq"]
    texts += ["\n".join(brute.prose(rng, 12, 3) for _ in range(4)) for _ in range(20)]
    found = {r.doc_id: r for r in rules.judge(brute.table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        n, *rest = brute.line_statistics(text)
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == [n, *rest], text
        assert r.base_failed == (n < 20 or 100 * rest[-1] > 30 * n)
        assert not (r.kept and r.base_failed)


def test_lines_are_cleaned_before_the_verdict(spark):
    sentence = "The old harbour was quiet that morning, and nobody saw the boat leave."
    other = "Two hours later a fisherman found the empty hull drifting far from shore."
    page = "\n".join([sentence, "Home | News | About | Contact", other,
                      "© 2020. All rights reserved."])
    menu = "\n".join(["Home | News | About | Contact | Shop | Help"] * 2 + ["WOW!! BUY!! NOW!! CHEAP!!"] * 3)
    found = {r.doc_id: r for r in rules.judge(brute.table(spark, [page, menu + "\n" + sentence])).collect()}
    assert found[0].kept and found[0].cleaned_text == f"{sentence}\n{other}"
    assert not found[1].kept


def labelled(spark, rows):
    return spark.createDataFrame([(i, label, label) for i, label in rows], "doc_id long, quality int, toxic int")


def test_toxicity_is_found_in_disguise(spark):
    rng = random.Random(1)
    rude = ["moron", "idiot", "loser"]  # made-up insults for the test
    texts, labels = [], []
    for i in range(300):
        words = brute.prose(rng, 60).split()
        if i % 3 == 0:
            words[rng.randrange(60)] = words[rng.randrange(60)] = rng.choice(rude)
        texts.append(" ".join(words))
        labels.append((i, int(any(w in words for w in rude))))
    texts += ["you m0ron, you іdiot", "the committee met at noon", None, "", "what a l0ser " * 3]
    found = {r.doc_id: r for r in toxicity.score_toxicity(
        brute.table(spark, texts), labelled(spark, labels), held_out(3, 1)).collect()}
    assert [found[i].predicted for i in range(300, 305)] == [1, 0, 0, 0, 1]
    assert all(found[i].predicted == label for i, label in labels)
    assert all((r.score >= 0.7) == (r.predicted == 1) and 0 <= r.score <= 1 for r in found.values())
    nothing = toxicity.score_toxicity(brute.table(spark, texts), labelled(spark, labels).limit(0))
    assert {r.predicted for r in nothing.collect()} == {0}


def test_labels_of_one_kind_teach_nothing(spark):
    docs = brute.table(spark, ["you moron", "a fine day", None])  # a made-up insult
    for label in (0, 1):
        labels = labelled(spark, [(0, label), (1, label)])
        assert {(r.score, r.predicted) for r in toxicity.score_toxicity(docs, labels).collect()} == {(0.0, 0)}


def test_conflicting_labels_count_as_the_larger(spark):
    docs = brute.table(spark, ["some text", "some text"])
    labels = labelled(spark, [(0, 0), (0, 1), (1, 1)])
    assert {r.score for r in classifier.score_quality(docs, labels).collect()} == {1.0}


def test_a_page_of_unclosed_tags_is_read_once():
    for tag in ("<script ", "<!-- ", "<a ", "<title>", '<a href="'):
        started = time.monotonic()
        page = tag * (1_000_000 // len(tag))
        warc.plain_text(page + "<p>")
        warc.page_facts(page + ">")
        assert time.monotonic() - started < 5


def test_exception_phrases_do_not_count():
    matcher = toxicity.Matcher({"trash": 2.0})
    assert matcher.density("put it in the trash can") == 0
    assert matcher.density("you trash") == 1.0
    assert matcher.density("the potrash") == 0


def test_quality_is_learned_on_held_out_rows(spark):
    rng = random.Random(1)
    texts = [("BUY!! NOW!! " * 20) if i % 2 else brute.prose(rng, 50) for i in range(200)] + [None, ""]
    labels = [(i, 1 - i % 2) for i in range(200)]
    found = classifier.score_quality(brute.table(spark, texts), labelled(spark, labels), held_out(4, 2)).collect()
    assert len(found) == len(texts)
    held = [r for r in found if r.held_out and r.doc_id < 200]
    assert held and all(r.predicted == 1 - r.doc_id % 2 for r in held)
    alone = classifier.score_quality(brute.table(spark, texts), labelled(spark, labels[:1])).collect()
    assert {r.score for r in alone} == {1.0}


def test_reworded_questions_are_found(spark):
    question = ("Yesterday the farmer Alice sold 12 boxes of apples for 30 dollars each. "
                "How much did Alice earn if every box held 5 kg of fruit?")
    changed = question.replace("Alice", "Bruno").replace("12", "48").replace("30", "7").replace("kg", "pounds")
    mixed = changed.replace("did Bruno", "did Carla")  # one name became two
    filler = brute.prose(random.Random(1), 40)
    docs = brute.table(spark, [f"{filler} {question} {filler}", f"{filler} {changed}", f"{filler} {mixed}",
                               filler, None, "", (None, question)])
    items = spark.createDataFrame([(5, question), (6, None), (7, "Too short."), (5, question)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.exact) for r in decontaminate.benchmark_matches(docs, items).collect())
    assert found == [(0, 5, True), (1, 5, False)]
    assert decontaminate.without_benchmark(docs, items).count() == 5
    assert decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0


def test_questions_dense_in_slots_and_short_ones_are_found(spark):
    train = "A train travels 60 km in 2 hours and 90 km in 3 hours. What is its average speed?"
    other = train.replace("60", "80").replace("90", "70")
    eggs = "How many eggs are in 3 boxes of 12?"
    short = "What is 7 times 8?"
    series = "1 2 4 8 16 32 64 128 256 512 1024 2048 4096"
    items = spark.createDataFrame([(1, train), (2, eggs), (3, short), (4, series)], "item_id long, text string")
    filler = brute.prose(random.Random(1), 40)
    docs = brute.table(spark, [f"{filler} {train} {filler}", f"{filler} {other}", f"{filler} 12) {eggs} {filler}",
                               f"Exercises\n{eggs}", f"{filler} {short}", "What is 7 times 9?", series,
                               " ".join(map(str, range(300))), "- " * 40])
    found = sorted((r.doc_id, r.item_id, r.exact) for r in decontaminate.benchmark_matches(docs, items).collect())
    assert found == [(0, 1, True), (1, 1, False), (2, 2, True), (3, 2, True), (4, 3, True), (6, 4, True)]


def test_one_odd_slot_does_not_hide_a_question(spark):
    story = ("On Monday the baker Alice filled 3 boxes with bread and 3 bags with rolls for the market. "
             "Later that day the baker Alice sold all of the bread but only a third of the rolls, "
             "so how many boxes and bags did the baker Alice carry home again?")
    typo = story.replace("did the baker Alice", "did the baker Alicia")
    parted = story.replace("3 boxes", "4 boxes").replace("3 bags", "5 bags")
    filler = brute.prose(random.Random(1), 40)
    docs = brute.table(spark, [f"{filler} {typo} {filler}", f"{filler} {parted}", filler])
    items = spark.createDataFrame([(1, story)], "item_id long, text string")
    found = sorted((r.doc_id, r.exact) for r in decontaminate.benchmark_matches(docs, items).collect())
    assert found == [(0, False), (1, False)]


def parsed(record: bytes):
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and rest == rest[:int(fields["Content-Length"])] + b"\r\n\r\n"
    return fields, rest[:-4]


def test_derived_records_point_back_to_their_response(spark):
    page = ("<html lang=en><head><title>A &amp; B</title><style>p{}</style></head><body><p>First&nbsp;line"
            "<p>Second <b>line</b><a href='/x'>link</a><script>no()</script></body></html>").encode()
    # made-up responses
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Cache: hit\r\n\r\n" + page
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", block, "sha1:AAA", None),
            (None, None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, "
                                            "block_digest string, payload_digest string").withColumn("record", F.lit(1))
    found = warc.derived_records(responses).collect()
    assert [r.warc_type for r in found] == ["metadata", "conversion"] * 2
    about, text = found[:2]
    for record in (about, text):
        fields, body = parsed(record.record)
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and body == record.block
        assert fields["WARC-Block-Digest"] == warc.digest(body) == record.block_digest
        assert record.payload_digest == warc.digest(page)
    assert text.block.decode() == "First line\nSecond linelink"
    for line in ("source-header-X-Cache: hit", "source-block-digest: sha1:AAA", "title: A & B", "outlink: /x"):
        assert line in about.block.decode().split("\r\n")


@pytest.mark.parametrize("coding, pack", [
    ("gzip", gzip.compress), ("deflate", zlib.compress), ("deflate", lambda page: zlib.compress(page)[2:-4]),
    ("gzip", bytes), ("identity", bytes)])
@pytest.mark.parametrize("chunked", [True, False])
def test_packed_and_chunked_bodies_are_read(coding, pack, chunked):
    page = b"<html><head><title>Tides</title></head><body><p>High water<p>Low water <a href=/moon>moon</a></body></html>"
    body = packed = pack(page)
    if chunked:
        body = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (packed[:20], packed[20:])) + b"0\r\n\r\n"
    # made-up response
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {coding}\r\n"
    head += "Transfer-Encoding: chunked\r\n" if chunked else ""
    source = dict.fromkeys(("record_id", "target_uri", "date", "block_digest", "payload_digest"))
    about, text = warc.derive(source | {"block": head.encode() + b"\r\n" + body})
    assert text["block"].decode() == "High water\nLow water moon"
    assert {"title: Tides", "outlink: /moon"} <= set(about["block"].decode().split("\r\n"))
    assert about["payload_digest"] == warc.digest(packed)
