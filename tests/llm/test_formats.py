"""Chat windows, pseudonyms, web archives, quality rules and toxicity on small invented rows."""

import base64
import collections
import gzip
import hashlib
import itertools
import os
import random
import re

from pyspark.sql import functions as F

from vitrine.llm import chat, line_quality, pseudonyms, toxicity, warc

TURNS = "conv_id long, turn long, role string, text string, window string"


def test_escaping_is_reversible():
    marks = ["<", "|", "\\", "</s>", "<|", "[INST]", "[/INST]", "<<SYS>>", "<\\|", "[\\INST]", "x", "<\\\\/s>", "|>"]
    for parts in itertools.product(marks, repeat=3):
        text = "".join(parts)
        assert chat.unescape(chat.escape(text)) == text
        assert not re.search(r"<\||</?s>|\[/?INST\]|<</?SYS>>", chat.escape(text))


def _turns(spark):
    draw, rows = random.Random(5), []
    for conv in range(6):  # made-up chat turns
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * draw.randint(1, 30)
        rows += [(conv, i, role, f"c{conv}t{i} " + "w " * draw.randint(0, 40), None) for i, role in enumerate(roles)]
    rows += [(90, None, None, None, None), (90, 1, "assistant", "<|turn|> </s>", None), (90, 1, "assistant", "<|turn|> </s>", None),
             (None, 0, "user", "no id", None), (91, 0, "assistant", "w " * 500, None)]
    return spark.createDataFrame(rows, TURNS), rows


def test_windows_keep_every_turn_once_and_in_order(spark):
    table, rows = _turns(spark)
    for segment in (1000, 7):
        windows = chat.format_windows(table, budget=100, history=2, segment_turns=segment).collect()
        read = collections.defaultdict(list)
        learned = collections.defaultdict(str)
        for w in sorted(windows, key=lambda w: (w.segment, w.window)):
            turns = chat.parse_window(w.text)
            assert w.n_tokens <= 100 or len(turns) - w.repeated == 1
            if w.conv_id in (1, 3, 5):
                assert turns[0][0] == "system"
            read[w.conv_id] += turns[w.repeated:]
            for span in w.loss:
                learned[w.conv_id] += chat.unescape(w.text[span.start:span.stop].removesuffix(chat.CLOSE))
        for conv in {r[0] for r in rows}:
            own = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
            assert read[conv] == [(r[2], r[3] or "") for r in own]
            assert learned[conv] == "".join(r[3] for r in own if r[2] == "assistant")
    digests = {r.conv_id: r for r in chat.conversation_digests(chat.format_windows(table, budget=100)).collect()}
    assert digests[91].loss_chars == 1000 and digests[90].n_turns == 3
    assert chat.format_windows(table.limit(0)).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal values
    card, phone, ip, date, mail = "4539148803436467", "+1 (212) 555-0187", "10.20.30.40", "1984-02-29", "Ann.b7@mail2.example.com"
    texts = [f"x {card}, {phone} y", f"{card}\n{ip}!{date} {mail}.", None, "", "version 4.0. of 999.1.1.1 on 2023-02-30", "a" * 100_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "key").collect()}
    assert [got[i].n_replaced for i in range(6)] == [2, 4, 0, 0, 0, 0]
    assert [got[i].text for i in range(2, 6)] == texts[2:]
    new = re.fullmatch(r"x (\d{16}), \+\d \(\d{3}\) \d{3}-\d{4} y", got[0].text)[1]
    assert got[1].text.startswith(new) and new != card
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(new))) % 10 == 0
    assert re.fullmatch(r"\d{16}\n(\d+\.){3}\d+!\d{4}-\d\d-\d\d [A-Z][a-z]{2}\.[a-z]\d@[a-z]{4}\d\.[a-z]{7}\.com\.", got[1].text)
    assert pseudonyms.pseudonymize(docs, "other").where("doc_id = 0").first().text != got[0].text


def test_only_numbers_with_a_card_checksum_are_replaced(spark):
    # made-up numbers; the cards have a valid checksum, the plain one has none
    plain, card, long = "9807915762804490", "4539 1488 0343 6467", "6212 3456 7890 1234 569"
    texts = [plain, "9807 9157 6280 4490", f"2027 {card} 123", f"{plain} {card}", long, "+49 1234 5678 9012"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "key").collect()}
    assert [got[i].n_replaced for i in range(6)] == [0, 0, 1, 1, 1, 1]
    assert [got[i].text for i in range(2)] == texts[:2]
    new = re.fullmatch(r"2027 (\d{4} \d{4} \d{4} \d{4}) 123", got[2].text)[1]
    assert new != card and got[3].text == f"{plain} {new}"
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4} \d{3}", got[4].text) and got[4].text[-7:] != long[-7:]


def test_ordinary_numbers_are_no_phone_numbers(spark):
    # made-up sentences and numbers
    plain = ["grew by +10000 units; Smith et al. (2019) 123-145", "+999 12 34", "(12) 345-678", "+1 23 45"]
    phones = ["+1 (212) 555-0187", "(11) 98765-4321", "+351 21 234 5678", "(020) 7946 0958"]
    docs = spark.createDataFrame([(t,) for t in plain + phones + phones], "text string")
    got = [(r.text, r.n_replaced) for r in pseudonyms.pseudonymize(docs, "k").collect()]
    assert got[:4] == [(t, 0) for t in plain]
    assert [n for _, n in got[4:]] == [1] * 8 and got[4:8] == got[8:]
    assert pseudonyms.pseudonymize(docs.limit(0), "k").count() == 0


def test_only_an_opening_system_turn_opens_every_window(spark):
    # made-up chat turns; conversation 2 has a system turn in its middle only
    rows = [(conv, i, "system" if i == 1 - conv or (conv == 2 and i == 3) else "user", f"c{conv}t{i}", None)
            for conv in (1, 2) for i in range(30)]
    windows = chat.format_windows(spark.createDataFrame(rows, TURNS), budget=5, history=1, segment_turns=10).collect()
    opens = {(w.conv_id, w.segment): chat.parse_window(w.text)[0][0] for w in windows if w.window == 0}
    assert [opens[1, s] for s in range(3)] == ["system"] * 3 and [opens[2, s] for s in range(3)] == ["user"] * 3


def test_permutation_is_one_to_one(spark):
    every = spark.range(1000).select(F.transform(F.array(F.floor(F.col("id") / 100), F.floor(F.col("id") / 10) % 10, F.col("id") % 10),
                                                 lambda d: d.cast("int")).alias("d"))
    moved = every.select(F.array_join(pseudonyms.permute(pseudonyms.digits(F.col("d"), 10), "k").cast("array<string>"), "").alias("m"))
    assert moved.distinct().count() == 1000
    days = spark.range(0, 146_097, 97).select(F.date_format(F.date_add(F.lit("1800-01-01").cast("date"), F.col("id").cast("int")),
                                                            "yyyy-MM-dd").alias("d"))
    assert days.select(pseudonyms.date_pseudonym(F.col("d"), "k")).distinct().count() == days.count()


def test_archives_give_back_every_capture(spark, work_dir):
    html = ["<p>a</p>", "<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\n", "é" * 70_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i}\r\n", h, None if i == 5 else "GET /\r\n\r\n", f"n: {i}")
                                   for i, h in enumerate(html)], "capture_id long, url string, payload string, request string, metadata string")
    warc.write_archives(pages, f"{work_dir}/a", records_per_file=4)
    captures = warc.assemble_captures(warc.read_records(spark, f"{work_dir}/a")).collect()
    assert len(captures) == len(html)
    ids = {c.capture: int(bytes(c.metadata[0].payload)[3:]) for c in captures}
    for c in captures:
        i, text = ids[c.capture], (html[ids[c.capture]] or "").encode()
        last = max(k for k, h in enumerate(html) if (h or "").encode() == text)
        assert len(c.requests) == (i != 5)
        assert c.response.type == ("response" if last == i else "revisit")
        assert c.response.payload_bytes == len(text)
        assert c.response.payload_digest == base64.b32encode(hashlib.sha1(text).digest()).decode()
        if last == i:
            assert bytes(c.response.payload) == text
        else:
            assert ids[c.response.refers_to] == last


def test_captures_without_ids_of_their_own_stay_apart(spark, work_dir):
    schema = "capture_id long, url string, payload string, request string, metadata string, type string"
    rows = [(None, "u", "p", "GET 1", "n: 1", "x"), (None, "u", "q", "GET 2", "n: 2", "x"), (7, "u", "p", "GET 3", "n: 3", "x"),
            (7, "v", "r", "GET 4", "n: 4", "x")]
    warc.write_archives(spark.createDataFrame(rows, schema), f"{work_dir}/a")
    got = warc.assemble_captures(warc.read_records(spark, f"{work_dir}/a")).collect()
    assert sorted((c.requests[0].http_head, bytes(c.metadata[0].payload), len(c.requests)) for c in got) == [
        (f"GET {i}", f"n: {i}".encode(), 1) for i in (1, 2, 3, 4)]
    warc.write_archives(spark.createDataFrame([], schema), f"{work_dir}/b")
    assert warc.assemble_captures(warc.read_records(spark, f"{work_dir}/b")).count() == 0


def test_damaged_and_cut_off_records_are_marked(spark, work_dir):
    def record(name, payload, stated):
        digest = base64.b32encode(hashlib.sha1(stated).digest()).decode()
        return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"

    large = random.Random(5).randbytes(3 * warc.CHUNK)  # does not shrink, so it spans several chunks
    records = [record("good", b"abc", b"abc"), record("damaged", b"abX", b"abc"), record("large", large, large),
               record("cut", b"0123456789", b"0123456789")[:-8]]
    plain = b"".join(records)
    for name, data in (("plain.warc", plain), ("whole.warc.gz", gzip.compress(plain)),
                       ("members.warc.gz", b"".join(map(gzip.compress, records)))):
        os.mkdir(f"{work_dir}/{name}-folder")
        with open(f"{work_dir}/{name}-folder/{name}", "wb") as f:
            f.write(data)
        got = {r.record_id: (r.payload_bytes, r.intact) for r in warc.read_records(spark, f"{work_dir}/{name}-folder").collect()}
        assert got == {"good": (3, True), "damaged": (3, False), "large": (len(large), True), "cut": (6, False)}


def test_captures_are_tied_in_either_direction(spark, work_dir):
    ties = [("i", "warcinfo", ""), ("q1", "request", ""), ("r1", "response", "q1"), ("m1", "metadata", "q1"),  # the response names its request
            ("r2", "response", ""), ("q2", "request", "r2"), ("m2", "metadata", "q2"), ("n2", "metadata", "m2"),  # a chain
            ("r3", "revisit", "q3 m3"), ("q3", "request", ""), ("m3", "metadata", ""),  # two named at once
            ("q4", "request", "gone"), ("m4", "metadata", "q4"), ("r5", "resource", "")]
    with open(f"{work_dir}/a.warc", "wb") as f:
        for name, kind, to in ties:
            named = "".join(f"WARC-Concurrent-To: {x}\r\n" for x in to.split())
            f.write(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n{named}Content-Length: 1\r\n\r\nx\r\n\r\n".encode())
    got = {c.capture: (c.response and c.response.record_id, {x.record_id for x in c.requests}, {x.record_id for x in c.metadata})
           for c in warc.assemble_captures(warc.read_records(spark, work_dir)).collect()}
    assert got == {"r1": ("r1", {"q1"}, {"m1"}), "r2": ("r2", {"q2"}, {"m2", "n2"}), "r3": ("r3", {"q3"}, {"m3"}),
                   "gone": (None, {"q4"}, {"m4"}), "r5": ("r5", set(), set())}


def test_quality_counts_match_plain_python(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choice(["a", "b", "c", " ", " ", "\n", "#", "\t", "é|"]) for _ in range(draw.randint(0, 300))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate([*texts, None, "", "one two"])], "doc_id long, text string, source string")
    for r in line_quality.quality_verdicts(docs).collect():
        text = texts[r.doc_id] if r.doc_id < len(texts) else ("one two" if r.doc_id == len(texts) + 2 else "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_documents_made_of_a_hosts_notices_are_rejected(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    notice = own("n", 60)
    rows = [(i, f"{notice}\n{own(i, 5)}", "h") for i in range(20)]  # little but the notice
    rows += [(100 + i, f" {notice.upper()} \n{own(i + 50, 90)}", "h") for i in range(5)]  # mostly their own text
    rows += [(200, f"{notice}\n{own(200, 5)}", "other"), (300, own(300, 70), None)]
    rows += [(400 + i, own(400, 80), "h") for i in range(30)]  # copies of one text
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_quality.quality_verdicts(docs, max_documents=10).collect()}
    assert {i for i, r in got.items() if not r.kept} == set(range(20))
    assert got[100].removed_words == 60 and got[200].removed_words == 0
    assert line_quality.quality_verdicts(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_keep_their_own_losses(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    notice = own("n", 30)
    rows = [(i, f"{notice}\n{own(i, 100)}", "h") for i in range(20)]
    rows += [(500, f"{notice}\n{own(500, 100)}", "h"), (500, own(501, 100), "h"), (None, f"{notice}\n{own(502, 40)}", "h")]
    rows += [(600, f"{notice}\n{own(600, 100)}", "h")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [(r.doc_id, r.n_words, r.removed_words, r.kept) for r in line_quality.quality_verdicts(docs).where(
        "doc_id >= 500 OR doc_id IS NULL").collect()]
    assert sorted(got, key=str) == sorted(
        [(500, 130, 30, True), (500, 100, 0, True), (None, 70, 30, False)] + [(600, 130, 30, True)] * 3, key=str)


def test_notices_are_found_on_hosts_of_any_size(spark, work_dir):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    notice, rare = own("n", 60), own("r", 60)
    rows = [(1000 * size + i, f"{notice if i % 2 else rare if i < 24 else ''}\n{own(i, 20)}", f"h{size}")
            for size in (200, 400, 3000) for i in range(size)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{work_dir}/documents.parquet")
    got = line_quality.document_quality(spark, work_dir).where("n_words > 20").collect()
    for r in got:
        size, i = next((s, r.doc_id - 1000 * s) for s in (3000, 400, 200) if r.doc_id >= 1000 * s)
        common = i % 2 == 1 or size < 1200  # 12 documents hold the rare line: over 1% of the smaller hosts only
        assert (r.removed_words, r.kept) == ((60, False) if common else (0, True))
    assert len(got) == 1800 + 3 * 12


def test_toxicity_learns_words_and_pairs(spark):
    draw, words = random.Random(7), [f"w{i}" for i in range(400)]

    def text(toxic, kind):  # made-up insult "zot", and a pair whose words are harmless alone
        own = [draw.choice(words) for _ in range(60)]
        at = draw.randrange(55)
        own[at:at + 2] = (["zot", "zot"] if kind else ["red", "fox"]) if toxic else draw.choice([["red", "w1"], ["w2", "fox"]])
        return " ".join(own)

    rows = [(i, text(i % 3 == 0, i % 2), int(i % 3 == 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 2000"), max_rows=2000)
    assert len(model.slots) < 2000
    got = toxicity.score(docs.where("doc_id >= 2000"), model).collect()
    assert sum((r.toxicity >= 0.3) == bool(r.toxic) for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0)], "doc_id long, text string, toxicity double")
    assert len({r.toxicity for r in toxicity.score(odd, model).collect()}) == 1
    assert toxicity.train(docs, docs.limit(0)).intercept == 0
