"""Corpus operators against plain-Python versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from wagerlake.llm import (decontamination, language_model, near_duplicates, page_text, quality, repeated_passages,
                           subwords, surrogates, toxicity, warc)
from wagerlake.session import work_folder

_random = random.Random(7)


def _text(count: int) -> str:
    return " ".join("".join(_random.choices("abcdeé", k=4)) for _ in range(count))


SHARED = _text(60)
LONG = _text(3000)
# Made-up documents: null, empty and long texts, copies, near copies and a repeated row.
ROWS = [(1, None, "a"), (2, "", "a"), (3, LONG, None), (4, LONG, "b"), (5, LONG.replace(" ", "  ", 5) + " end", "b"),
        (6, f"{_text(40)}\n{SHARED}", "b"), (7, f"{SHARED} {_text(40)}", "a"), (7, f"{SHARED} {_text(40)}", "a"),
        (8, "one two", "a"), (9, "one two", "a"), (10, _text(200), "a"), (11, " \n\t", "a")]


@pytest.fixture()
def docs(spark):
    # The extra columns clash with those that the operators add.
    return spark.createDataFrame([(*r, 0, "x") for r in ROWS],
                                 "doc_id long, text string, source string, N_Words int, score string")


def _empty(docs):
    return docs.where("doc_id < 0")


def test_repeated_passages(docs):
    first = {}
    for i, text, _ in ROWS:
        words = (text or "").split()
        for at in range(len(words) - 49):
            key = tuple(words[at:at + 50])
            first[key] = min(first.get(key, i), i)
    expected = Counter()
    for i, text, _ in ROWS:
        words, gone = (text or "").split(), set()
        for at in range(len(words) - 49):
            if first[tuple(words[at:at + 50])] < i:
                gone.update(range(at, at + 50))
        expected[i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)] += 1
    found = repeated_passages.remove_repeated_passages(docs, sketch_bits=20)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()) == expected
    assert repeated_passages.remove_repeated_passages(_empty(docs), sketch_bits=20).count() == 0


def test_near_duplicates(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11}
    assert near_duplicates.near_duplicate_classes(_empty(docs)).count() == 0


def test_near_duplicates_of_members_of_large_groups(spark):
    # Made-up copies of one text, each with a further text that is only similar enough to that copy.
    def edited(words, places):
        return [_text(1) + "x" if i in places else word for i, word in enumerate(words)]

    original, rows = _text(400).split(), []
    for i in range(40):
        places = _random.sample(range(2, 398, 6), 10)
        copy = edited(original, places[:2])
        rows += [(i + 1, " ".join(copy)), (i + 100, " ".join(edited(copy, places[2:])))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame([(0, " ".join(original)), *rows], "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 401, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, other = np.ones(300), np.concatenate([np.full(100, 3.0), np.ones(200)])
    a = near_duplicates.dart_signature(elements[:300], one, 1024)
    b = near_duplicates.dart_signature(elements[100:], other, 1024)
    assert (a == b).mean() == pytest.approx(200 / 600, abs=0.06)


def test_quality_rules(spark, docs):
    lines = [(100 + i, f"Home | Page {i}\n{_text(30)}", "c") for i in range(40)] + [(200, "Home | Page 3\n" * 9, "c")]
    rows = {r.doc_id: r for r in quality.apply_quality_rules(spark.createDataFrame(lines, docs.select(
        "doc_id", "text", "source").schema)).collect()}
    assert all(rows[100 + i].kept and "Home" not in rows[100 + i].clean_text for i in range(40))
    assert not rows[200].kept and rows[200].n_dup_lines == 8 and rows[200].n_repeat_words == 36
    found = {r.doc_id: r for r in quality.apply_quality_rules(docs).collect()}
    assert found[1].base_failed and found[1].n_words == 0 and found[3].n_words == 3000 and found[3].kept
    assert quality.apply_quality_rules(_empty(docs)).count() == 0


def test_boilerplate_longer_than_the_rest_of_its_page(spark):
    # Made-up pages: a long notice and a few words of their own, and copies of one page.
    notice, copied = _text(40), f"{_text(30)}\n{_text(20)}"
    rows = [(i, f"{notice}\n{_text(4)}", "a") for i in range(20)] + [(100 + i, copied, "a") for i in range(20)]
    found = quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id < 100, r.kept, r.n_boilerplate_words) for r in found} == {(True, False, 40), (False, True, 0)}


def test_benchmark_passages_by_broadcast_and_join(spark, docs):
    items = spark.createDataFrame([(1, " ".join(SHARED.split()[5:25]).upper()), (2, "ONE, two!"), (3, None), (None, "x"),
                                   (4, ""), (1, SHARED)], "item_id long, text string")
    columns = ["doc_id", "n_hit", "items", "clean_text"]
    found = decontamination.find_item_passages(docs, items, clean=True).select(columns).collect()
    joined = decontamination.find_item_passages(docs, items, clean=True, max_broadcast_windows=1).select(columns).collect()
    assert sorted(map(str, found)) == sorted(map(str, joined))
    by_id = {r.doc_id: r for r in found}
    assert by_id[7].items == ["1"] and by_id[8].items == ["2"] and by_id[8].clean_text == ""
    assert by_id[10].n_hit == 0 and by_id[1].clean_text is None and by_id[10].clean_text == ROWS[10][1]


def test_surrogates_keep_identity_and_format(spark):
    # Made-up personal data.
    rows = [(1, "Mrs. Jane Smith, +1 (017) 555-7713 or +1 017 555 7713, a.b@mail.example.org"),
            (2, "Mr Smith wrote a.b@mail.example.org from 10.2.3.4"), (3, None), (4, ""), (5, "nothing here"),
            (6, 'token = "24be64439e3e49cf"')]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    name = re.match(r"Mrs\. \w+ (\w+), \+1 \((\d{3})\) (\d{3})-(\d{4}) or \+1 (\d{3}) (\d{3}) (\d{4}), (\S+)$", found[1].text)
    assert name and name.group(2, 3, 4) == name.group(5, 6, 7) and name[1] != "Smith"
    assert found[2].text.startswith(f"Mr {name[1]} wrote {name[8]} from ") and "10.2.3.4" not in found[2].text
    assert found[3].text is None and found[4].text == "" and found[5].text == "nothing here"
    assert re.fullmatch(r'token = "[0-9a-f]{16}"', found[6].text) and found[6].text != rows[5][1]


def test_surrogates_for_further_forms(spark):
    # Made-up personal data and credentials.
    rows = [(1, "Mrs Jane Smith called. Smith paid, then Jane left Smith's house."), (2, "call (443) 555-5793 or +1 443 555 5793"),
            (3, "443-555-5793"), (4, "access_token=abcd1234efgh"), (5, '{"password": "abcd1234efgh"}'),
            (6, "client_secret='abcd1234efgh'"), (7, "030 1234567 on 01-02-2003"), (8, "clientSecret: abcd1234efgh")]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    name = re.fullmatch(r"Mrs (\w+) (\w+) called\. (\w+) paid, then (\w+) left (\w+)'s house\.", found[1].text)
    assert name[1] == name[4] != "Jane" and name[2] == name[3] == name[5] != "Smith" and found[1].n_surrogates == 5
    phone = re.fullmatch(r"call \((\d{3})\) (\d{3})-(\d{4}) or \+1 (\d{3}) (\d{3}) (\d{4})", found[2].text)
    assert phone.group(1, 2, 3) == phone.group(4, 5, 6) != ("443", "555", "5793")
    assert found[3].text == "-".join(phone.group(1, 2, 3))
    assert re.fullmatch(r"0\d\d \d{7} on 01-02-2003", found[7].text) and "1234567" not in found[7].text
    for i, form in ((4, "access_token={}"), (5, '{{"password": "{}"}}'), (6, "client_secret='{}'"), (8, "clientSecret: {}")):
        assert re.fullmatch(re.escape(form.format("VALUE")).replace("VALUE", r"(?!abcd1234efgh)\w{12}"), found[i].text)


def test_archives_round_trip_with_quoted_records(spark):
    quoted = "x" * 90 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1."
    pages = [(1, "u", quoted), (2, None, quoted), (3, "v\r\nX: 1", ""), (4, "w", None), (5, "é", "é" * 70)]
    path = work_folder(spark, "archives")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    found = {r.record_id: r for r in warc.read_records(spark, path).collect()}
    assert len(found) == 5 and found["<urn:page:2>"].refers_to == "<urn:page:1>"
    for i in (1, 3, 4, 5):
        payload = (pages[i - 1][2] or "").encode()
        assert found[f"<urn:page:{i}>"].payload == payload
        assert found[f"<urn:page:{i}>"].digest == hashlib.sha256(payload).hexdigest()


def test_pages_through_archives(spark, scratch):
    """Repeated payloads, null and empty ones, a quoted record and a row given twice, against plain Python."""
    quoted = "y" * 120 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1."
    pages = [(5, "a", "é" * 50), (3, "b", "é" * 50), (9, None, "é" * 50), (4, "c", "é" * 49), (6, "c", "é" * 49), (7, "d", None),
             (8, "e", ""), (10, "f", quoted), (11, "g", quoted), (12, "h", "z" * 300_000), (12, "h", "z" * 300_000)]
    expected = Counter()
    for page, _, html in pages:
        payload = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        revisit = len(payload) >= 100 and page != first
        expected[page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                 first if revisit else None] += 1
    schema = "page_id long, url string, html string"
    for name, rows in (("some", pages), ("none", [])):
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{scratch}/{name}/pages.parquet")
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert Counter(tuple(r) for r in warc.archived_pages(spark, f"{scratch}/some").select(*columns).collect()) == expected
    assert warc.archived_pages(spark, f"{scratch}/none").count() == 0


def _is_near(one: str, other: str) -> bool:
    shingles = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in (one, other)]
    return (shingles[0] & shingles[1]).total() >= 0.8 * (shingles[0] | shingles[1]).total()


def test_near_duplicates_against_all_pairs(spark):
    # Made-up texts, each with copies in which more and more words are replaced.
    texts = []
    for _ in range(40):
        words = _text(_random.randrange(60, 300)).split()
        texts.append(" ".join(words))
        for share in (0.005, 0.01, 0.02, 0.025, 0.03, 0.05):
            texts.append(" ".join(_text(1) + "x" if _random.random() < share else w for w in words))
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i - i % 7, i):
            if _is_near(texts[i], texts[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: root(i) for i in range(len(texts))}


def test_main_text():
    page = ("<body><nav><a>Home</a> <a>News</a></nav><div class='cookie-notice'>We use cookies a lot here</div><article><h1>A "
            "&amp; B</h1><p>Some <b>bo</b>ld\n text.</p><script>var x = '<p>';</script></article><div id=comments>me too</div>")
    assert page_text.main_text(page, {"": 1.0, "p": -0.01, "h1": -0.01}) == "A & B Some bold text."
    assert page_text.main_text("", {}) == ""


def test_main_text_keeps_what_only_sounds_like_furniture():
    text = _text(50)
    for names in ("class='layout with-sidebar'", "class=widget", "id='related-work'", "class='share-price'"):
        assert page_text.main_text(f"<body><div {names}><p>{text}</p><div class='share-buttons'>Send</div></div></body>", {}) == text
    page = f"<article><div class='post-header'><h1>Title</h1></div><p>{text}</p><div class=siteFooter>Legal</div></article>"
    assert page_text.main_text(page, {"": 1.0, "h1": -0.01, "div": -0.01, "p": -0.01}) == f"Title {text}"


def test_main_text_with_a_long_table():
    first, last = _text(100), _text(150)
    table = f"<table>{'<tr><td>a</td><td>b</td><td>c</td></tr>' * 60}</table>"
    content, expected = f"<p>{first}</p>{table}<p>{last}</p>", f"{first} {'a b c ' * 60}{last}"
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"
    for page in (f"{menu}<article>{content}</article>{menu}", f"{menu}<div>{content}</div>{menu}", f"<div>{menu}{content}{menu}</div>"):
        assert page_text.main_text(f"<body>{page}</body>", {}) == expected


def test_subwords_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = subwords.default_model_path()
    texts = ["", " ", "a  b\n\nc", "日本語 😀é\x00", "x" * 500, *[r[1] for r in ROWS if r[1]]]
    model, encoder = sentencepiece.SentencePieceProcessor(model_file=path), subwords.Encoder(subwords.load_vocabulary(path))
    ids, numbers = encoder.encode([t.encode() for t in texts])
    assert [part.tolist() for part in np.split(ids, np.cumsum(numbers)[:-1])] == [model.encode(t) for t in texts]
    assert encoder.decode(ids, numbers) == [t.encode() for t in texts]


def test_toxicity_and_language_model_on_held_out_rows(spark, small_dir):
    scores = toxicity.document_toxicity(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in scores]) >= 0.8
    found = language_model.document_scores(spark, small_dir).where("held_out").collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_language_model_counts(spark, docs):
    found = language_model.score_texts(docs.selectExpr("*", "doc_id in (8, 9) as trained")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(ROWS) and by_id[8].train_tokens == 6 and by_id[8].n_known == 3
    assert by_id[1].n_tokens == 1 and by_id[1].base_score == pytest.approx(np.log10(2.1 / 6.4))


def test_language_model_keeps_texts_in_short_runs(spark):
    texts = spark.range(0, 9, 1, 1).selectExpr("id as doc_id", "id < 8 as trained", "repeat(concat('w', id, ' x '), 30000) as text")
    chunks = language_model._chunks(texts).localCheckpoint()
    runs = language_model._counted(chunks, language_model._answers(chunks, 4)).collect()
    assert chunks.count() == 1 and sorted(i for r in runs for i in r.ids) == list(range(9))
    for run in runs:
        assert sum(run.lengths) == len(run.tokens) // 4 <= language_model.RUN_TOKENS
        tokens, seen, paired = (np.frombuffer(run[n], dtype=np.uint32) for n in ("tokens", "seen", "paired"))
        for i, first in zip(run.ids, np.cumsum([0, *run.lengths])):
            own = 30000 if i < 8 else 0
            assert seen[tokens[first:first + 2]].tolist() == [own, 240000]
            assert paired[first:first + 3].tolist() == [own // 30000, own, max(own - 1, 0)]


def test_secrets_are_no_plain_words_and_names_keep_their_script(spark):
    # Made-up credentials and names for the test.
    texts = ["Password: ________", "Your token: required", 'password = "________"', "api_key=a_______ and token: Ab12_____",
             "Mr Παπαδόπουλος met Mrs Սարգսյան", "Password: hunter2hunter"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(10 + i, f"token={c}_______") for i, c in enumerate("bcdefghijklmnopqrstuvwxyz")]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert [found[i] for i in range(3)] == texts[:3]
    assert len({found[i] for i in range(10, 35)}) == 25 and not {found[i] for i in range(10, 35)} & {t for _, t in rows}
    assert "hunter" not in found[5] and "Ab12" not in found[3]
    greek, armenian = re.fullmatch(r"Mr (\w+) met Mrs (\w+)", found[4]).groups()
    assert "Α" <= greek[0] <= "Ω" and "Ա" <= armenian[0] <= "Ֆ" and "Παπαδόπουλος" != greek


def test_one_of_a_group_of_near_copies_outlives_both_stages(spark):
    lines = [_text(12) for _ in range(30)]
    copies = [(i, "\n".join([*lines[:i], _text(12), *lines[i + 1:]]), "host") for i in range(12)]
    others = [(100 + i, _text(60), "host") for i in range(100)]
    docs = spark.createDataFrame(copies + others + others[:3], "doc_id long, text string, source string")
    good = quality.keep_good_documents(spark, docs, "")
    kept = near_duplicates.keep_one_per_class(spark, good, "")
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert sorted(i for i in ids if i >= 100) == [i for i, *_ in others]
    assert len([i for i in ids if i < 100]) == 1


def test_comments_are_no_content(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    article = f"<article><h1>Title</h1><p>{words('a', 60)}</p><ul><li>one</li><li>two</li></ul></article>"
    thread = "".join(f"<article class='comment'><p>{words('c', 80)}</p></article>" for _ in range(9))
    pages = [f"<body>{article}<div class='comments'>{thread}</div></body>",
             f"<body>{article}<section id=comments><p>{words('c', 900)}</p></section></body>",
             f"<body><nav>menu{article}{thread}</body>",
             f"<body>{article}<aside><article><p>{words('c', 90)}</p></article></aside><textarea>c0 c1</textarea></body>",
             None, ""]
    table = spark.createDataFrame([(i, "u", h, "own") for i, h in enumerate(pages)], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(table).collect()}
    for i in range(4):
        assert found[i].startswith("Title a0") and found[i].endswith("one two") and "c0" not in found[i], found[i][-80:]
    assert found[4] == found[5] == ""
    assert page_text.extract_main_text(table.limit(0)).count() == 0
