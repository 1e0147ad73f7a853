"""Corpus operators against brute force on small made-up texts, odd rows included."""

import base64
import hashlib
import os
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from txnscope.llm import contamination, languages, near_duplicates, packing, personal_data, repeats, secrets, spot_signatures, token_counts

SCHEMA = "doc_id bigint, text string, n_words int"
NUMBERS = " ".join(map(str, range(40)))
# Made-up texts: missing, empty, repeated, periodic and non-ASCII ones.
ROWS = [(1, None, 0), (2, "", 0), (3, "a " * 60, 0), (4, NUMBERS, 0), (4, NUMBERS, 0), (5, " ".join(map(str, range(5, 50))), 0), (6, "é\xa0b\x1cc d\x0be", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_repeats_match_brute_force(docs):
    split = [(i, (t or "").encode().split()) for i, t, _ in ROWS]
    seen = Counter(tuple(w[j : j + 35]) for _, w in split for j in range(len(w) - 34))
    expected = []
    for i, words in split:
        gone = {k for j in range(len(words) - 34) if seen[tuple(words[j : j + 35])] > 1 for k in range(j, j + 35)}
        expected.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == sorted(expected)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates(spark):
    base = [f"w{i}" for i in range(100)]
    edited = [*base[:50], "new", *base[51:]]
    other = [f"v{i}" for i in range(100)]
    rows = [(3, " ".join(base)), (7, " ".join(edited)), (9, " ".join(base).upper()), (10, " ".join(other)), (11, None), (12, " ")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {3: 3, 7: 3, 9: 3, 10: 10, 11: 11, 12: 12}


def test_one_row_of_each_group_is_left_when_ids_repeat(spark):
    def text(letter: str, changed: int = -1) -> str:
        return " ".join("new" if i == changed else f"{letter}{i}" for i in range(100))

    rows = [(1, text("a")), (1, text("a")), (2, text("a", 50)), (5, text("b")), (5, text("c")), (6, text("c", 50)), (7, text("b", 50)), (2, text("d")), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text or "") for r in left) == [(1, text("a")), (2, text("d")), (5, text("b")), (5, text("c")), (8, "")]
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in groups) == [
        (1, 1, False), (1, 1, True), (2, 1, False), (2, 2, True), (5, 5, True), (5, 5, True), (6, 5, False), (7, 5, False), (8, 8, True)
    ]


def test_tokens_and_packing_match_the_library(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    counts = token_counts.count_tokens(docs, f"{folder}/byte_bpe_50k.json").collect()
    assert [r.n_tokens for r in counts] == [len(library.encode(t or "", add_special_tokens=False).ids) for _, t, _ in ROWS]
    pieces = packing.pack(packing.cut_into_pieces(docs, f"{folder}/word_bpe_49k.json", 64), 64).collect()
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (one, at, length), (two, start, _) in zip(places, places[1:], strict=False):
        assert start == (at + length if one == two else 0)
    assert all(at + length <= 64 for _, at, length in places)


def test_packing_keeps_every_capacity(spark):
    lengths = [1 + i * 37 % 100 for i in range(400)]
    pieces = spark.createDataFrame([(i, 0, 0, n, 7) for i, n in enumerate(lengths)], "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
    bins = {}
    for p in packing.pack(pieces, 128, documents_each=4, attention_each=9000).collect():
        bins.setdefault(p.sequence_id, []).append(p.length)
    assert sorted(n for own in bins.values() for n in own) == sorted(lengths)
    assert all(sum(b) <= 128 and len(b) <= 4 and (len(b) == 1 or sum(n * n for n in b) <= 9000) for b in bins.values())
    assert len(bins) <= 1.15 * max(sum(lengths) / 128, len(lengths) / 4, sum(n * n for n in lengths) / 9000)


def test_secrets_are_confirmed_by_structure():
    # Made-up credentials: a token header that names an algorithm, and one that does not decode.
    token = "eyJhbGciOiJIUzI1NiJ9.eyJhIjoxfQ.c2ln"
    assert secrets.find_spans(f"x {token}") == [("jwt", 2, 2 + len(token))]
    assert secrets.find_spans("x eyJub3RoaW5n.abc.def") == []
    assert secrets.find_spans("Password: 'hunter22'") == [("assign", 0, 19)]
    assert secrets.is_private_key(bytes.fromhex("3009020100020105020107")) and not secrets.is_private_key(bytes.fromhex("3009020100020105020207"))


def test_secrets_in_other_wrappings():
    # Made-up keys: containers of the right shape without any real key in them.
    plain = bytes.fromhex("3009020100020105020107")
    encrypted = bytes.fromhex("301530 0d 06092a864886f70d01050d 3000 0404 01020304".replace(" ", ""))
    openssh = b"openssh-key-v1\0" + b"\0\0\0\4none" * 3

    def armour(data: bytes, label: str = "RSA PRIVATE KEY", header: str = "") -> str:
        return f"-----BEGIN {label}-----\n{header}{base64.b64encode(data).decode()}\n-----END {label}-----"

    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    forms = [
        openssh.hex(), base64.b64encode(armour(plain).encode()).decode(), armour(plain).encode().hex(), armour(bytes(range(32)), header=header),
        armour(encrypted, "ENCRYPTED PRIVATE KEY"), armour(plain).replace("\n", "\\n"),
    ]
    for form in forms:
        assert ("key", 2, 2 + len(form)) in secrets.find_spans(f"x {form} y"), form
    # A digest with its algorithm has the same two elements, but is no key.
    assert not secrets.is_private_key(bytes.fromhex("3031300d060960864801650304020105000420" + "ab" * 32))
    assert secrets.find_spans(armour(bytes(range(31)), header=header)) == []


def test_personal_data_spans_and_masks(spark):
    # Made-up contact data.
    rows = [(1, "é a@b.com, +1 (555) 555-1234, 4111 1111 1111 1111, 10.0.0.300", 1), (2, None, 2), (3, "clean", 5)]
    people = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in personal_data.with_personal_data(people).collect()}
    assert found == {1: [("email", 2, 9), ("phone", 11, 28), ("card", 30, 49)], 2: [], 3: []}
    assert [r.text for r in personal_data.mask_personal_data(people).collect()] == ["é [EMAIL], [PHONE], [CARD], 10.0.0.300", None, "clean"]


def test_account_numbers_end_where_their_country_says(spark):
    # Account numbers from public format examples, in made-up sentences.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947", "FR1420041010050500013M02606", "MT84MALT011000012345MTLCAST001S"]
    after = ["", " Bitte", " BIC ABCDEF2L", " 2024", ", Bank", " DE89 3704 0044 0532 0130 00"]
    rows = [(i, f"SE12 {n}{a}", 0) for i, (n, a) in enumerate((n, a) for n in numbers for a in after)]
    rows.append((99, "DE88 3704 0044 0532 0130 00 Bitte", 0))
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint"))
    expected = {i: f"SE12 [IBAN]{after[i % len(after)]}".replace(numbers[0], "[IBAN]") for i in range(len(rows) - 1)}
    assert {r.doc_id: r.text for r in masked.collect()} == {**expected, 99: rows[-1][1]}


def test_benchmark_passages(spark, docs):
    item = " ".join(f"word{i}" for i in range(30))
    texts = docs.select("doc_id", "text").union(spark.createDataFrame([(20, f"Before it. {item.upper()}! And after.")], "doc_id bigint, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id bigint, text string")
    found = contamination.benchmark_passages(texts, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.similarity) for r in found] == [(20, 1, 2, 1.0)]


def test_benchmark_items_that_repeat_or_are_short(spark):
    words = [f"word{i}" for i in range(59)]
    short, small = [f"short{i}" for i in range(13)], "What is the tallest tree?"
    items = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(words)), (3, " ".join(short)), (4, small), (5, "")]
    texts = [
        (20, " ".join(["so", *words[:30], "changed", *words[31:]])), (21, " ".join(["other", *short[1:], "end"])),
        (22, f"He asked: {small.lower()} Nobody knew."), (23, "What is the tallest old tree?"), (24, "tree"),
    ]
    found = contamination.benchmark_passages(spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    expected = [(20, 1, 1, 50 / 60), (20, 2, 1, 50 / 60), (21, 3, 0, 8 / 10), (22, 4, 2, 1.0)]
    assert sorted((r.doc_id, r.item_id, r.first_word, round(r.similarity, 9)) for r in found.collect()) == [(*e[:3], round(e[3], 9)) for e in expected]


def test_common_wording_is_no_leak(spark):
    texts = [(i, f"The answer number {i} is not here.") for i in range(50)] + [(90, "So what is the tallest tree? Nobody knew the answer.")]
    items = spark.createDataFrame([(1, "The"), (2, "What is the tallest tree?")], "item_id bigint, text string")
    found = contamination.benchmark_passages(spark.createDataFrame(texts, "doc_id bigint, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.common) for r in found) == sorted([(i, 1, True) for i, _ in texts] + [(90, 2, False)])


def test_long_texts_with_many_matches_take_linear_time(spark):
    import time

    # Made-up logs: addresses, token headers and special tokens, tens of thousands of each.
    addresses = [f"10.{i % 256}.{i // 256}.7" for i in range(40_000)]
    logs = spark.createDataFrame([(1, " ".join(addresses), 0)], "doc_id bigint, text string, n_chars bigint")
    start = time.time()
    spans = personal_data.with_personal_data(logs).select("personal_data").first()[0]
    at = 0
    for span, address in zip(spans, addresses, strict=True):
        assert (span.kind, span.start, span.end) == ("ip", at, at + len(address))
        at += len(address) + 1
    assert personal_data.mask_personal_data(logs).first().text == " ".join(["[IP]"] * len(addresses))
    assert secrets.find_spans("eyJ" * 300_000) == []
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    special = next(iter(Tokenizer.from_file(path).get_added_tokens_decoder().values())).content
    texts = spark.createDataFrame([(1, f"a{special}" * 60_000)], "doc_id bigint, text string")
    assert token_counts.count_tokens(texts, path).first().n_tokens == 120_000
    assert time.time() - start < 60


def test_character_classes_follow_the_library():
    from txnscope.llm.tokens import tokenizer

    known = tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    every = [c for c in range(0x80, 0x40000) if not 0xD800 <= c < 0xE000 and not chr(c).isspace()]
    text = "".join(f" a{chr(c)}a" for c in every)
    starts = {span[0] for _, span in known.library.pre_tokenizer.pre_tokenize_str(text)}
    letters = [4 * i + 2 not in starts for i in range(len(every))]
    assert [c for c, letter in zip(every, letters, strict=True) if letter != (known.classes[c] in (0, 6, 7, 8, 9))] == []


def test_near_duplicates_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "a b c d e f", "y")], "doc_id bigint, text string, text_key string")
    assert [tuple(r) for r in near_duplicates.without_near_duplicates(docs).collect()] == [(1, "a b c d e f", "x")]


def test_edited_texts_use_the_next_document(docs):
    ordered = sorted(((i, t or "") for i, t, _ in ROWS), key=lambda r: (-r[0], r[1]))
    expected = []
    for k, (i, text) in enumerate(ordered):
        half, after = len(text) // 2, ordered[(k + 1) % len(ordered)][1]
        expected.append((i, hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()))
    found = spot_signatures.edited_fingerprints(docs).select("doc_id", "edited_sha256").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_languages_learn_and_reject(spark):
    rows = [(i, f"the cat and the dog number {'abc'[i % 3]} went to the house", "en") for i in range(20)]
    rows += [(i, f"der Hund und die Katze {'abc'[i % 3]} gingen nach dem Haus", "de") for i in range(20, 40)]
    models = languages.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    texts = spark.createDataFrame([(1, "the house and the dog"), (2, "die Katze und der Hund"), (3, "12 34"), (4, None), (5, "щука жила в пруду")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in languages.classify_texts(texts, models).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert [found[i].rejected for i in (1, 2, 3, 4, 5)] == [False, False, True, True, True]


def test_wrong_labels_do_not_switch_rejection_off(spark):
    rows = [(i, f"the cat and the dog number {'abc'[i % 3]} went to the house", "en") for i in range(200)]
    rows += [(i, f"der Hund und die Katze {'abc'[i % 3]} gingen nach dem Haus", "de") for i in range(200, 400)]
    # Made-up strings of letters from scripts that no other text has, deliberately mislabelled.
    rows += [(400 + k, "".join(chr(start + j % 20) for j in range(60)), "en") for k, start in enumerate(range(0x1200, 0x1200 + 12 * 20, 20))]
    models = languages.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    texts = spark.createDataFrame([(1, "the house and the dog"), (2, "щука жила в пруду и каждый день плавала к берегу")], "doc_id bigint, text string")
    assert {r.doc_id: r.rejected for r in languages.classify_texts(texts, models).collect()} == {1: False, 2: True}


def test_languages_read_large_batches_in_small_pieces():
    texts = pa.array(["many words of one text " * 400] * 400)
    batch = pa.RecordBatch.from_arrays([texts, pa.array(["en"] * 400)], ["text", "lang"])
    list(languages._gram_counts(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    for _ in languages._gram_counts(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64e6
