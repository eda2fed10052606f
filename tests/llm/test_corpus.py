"""Corpus operators on small made-up rows, against plain versions of the same results."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from countwise.llm import (bpe, decontaminate, jaccard, languages, licenses, lines, pages, pseudonyms, quality,
                           separators)
from countwise.llm.lexicon import Lexicon, compile_lexicon
from countwise.llm.queries import VOCABULARY
from countwise.llm.tables import components

WORDS = "the a of river stone walks under bright morning cold letter seven house opens quickly".split()


def prose(seed, n):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "s", "ed", "y"]) for _ in range(n))


BASE = prose(1, 60)
#: Nulls, empty and very long texts, repeats, and texts that differ a little.
TEXTS = [None, "", "  \n\t ", "word", "two words", BASE, BASE, BASE.upper(), BASE + " end", "start " + BASE,
         BASE.replace("river", "water", 1), prose(2, 60), prose(3, 30_000), "é ü 日本  x", BASE + "\n" + BASE]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "en" if k % 2 else None, None if k % 3 else "web", 7, "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, lang string, source string, "
                                                   "n_chars long, component_id string")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(documents, nothing):
    rows = by_id(quality.judge(documents))
    for k, text in enumerate(TEXTS):
        words, m = split(text), rows[k]["m"]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        filled = [line for line in (text or "").split("\n") if split(line)]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(filled) - len({*filled})), k
        assert rows[k]["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert rows[5]["kept"] and not rows[0]["kept"]
    assert quality.keep_good(documents).columns == documents.columns
    assert quality.judge(nothing).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups(documents, nothing, size, percent):
    def shingles(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(split(text))).split(" ") if split(text) else []
        return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1 if words else 0))}

    sets, group = [shingles(text) for text in TEXTS], [*range(len(TEXTS))]
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(jaccard.near_duplicate_groups(documents, size, percent))
    assert [(found[k]["n_shingles"], found[k]["component_id"]) for k in range(len(TEXTS))] == [
        (len(s), g) for s, g in zip(sets, group)]
    assert jaccard.near_duplicate_groups(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    labels = {row["node"]: row["component"] for row in components(edges).collect()}
    assert labels == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance_within_a_band(edits):
    chosen = random.Random(edits)
    first = ["".join(chosen.choices("abé", k=chosen.randint(0, 20))) for _ in range(800)]
    second = ["".join(x for x in text if chosen.random() > 0.1) + chosen.choice(["", "a", "bb"]) for text in first]
    expected = [distance(a, b) <= edits for a, b in zip(first, second)]
    assert lines.within_edits(first, second, edits).tolist() == expected


def test_repeated_lines(spark, nothing):
    line = "This line has more than thirty-two characters, number 17"
    own = [prose(k, 40) for k in (11, 12, 13)]
    rows = [(1, f"{line}\n{own[0]}"), (2, f"{own[1]}\n{line[:-2]}18\nshort"), (3, f"{line}!\n{own[2]}\n\n"),
            (4, f"{line}\n{own[0]}"), (5, None), (6, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {(r["doc_id"], r["line_no"]): r for r in lines.line_classes(frame).collect()}
    assert [classes[k]["class_doc_id"] for k in ((1, 0), (2, 1), (3, 0), (4, 0), (4, 1))] == [1, 1, 1, 1, 1]
    assert classes[1, 0]["n_texts"] == 3 and classes[2, 2]["class_doc_id"] == 2
    kept = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(frame).collect()}
    assert kept == {1: rows[0][1], 2: f"{own[1]}\nshort", 3: f"{own[2]}\n\n", 4: "", 5: None, 6: ""}
    assert lines.line_classes(nothing).count() == 0


def test_short_lines_have_classes_and_repeated_sentences_go(spark):
    rows = [(k, f"{prose(50 + k, 20)}\nAll rights reserved.\n}}\n") for k in range(3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {(r["doc_id"], r["line_no"]): (r["class_doc_id"], r["repeats"]) for r in lines.line_classes(frame).collect()}
    assert [classes[k, n] for k in (0, 2) for n in (1, 2, 3)] == [(0, False)] * 2 + [(None, False)] + [(0, True)] * 2 + [(None, False)]
    found = by_id(lines.without_repeated_lines(frame))
    assert [found[k]["text"] for k in range(3)] == [rows[0][1]] + [f"{prose(50 + k, 20)}\n}}\n" for k in (1, 2)]


def test_lines_only_copies_share_stay_and_documents_without_an_id_lose_theirs(spark):
    own, added, last = prose(41, 90), prose(42, 8), prose(43, 30)
    rows = [(1, own), (2, f"{own}\n{added}"), (3, f"{last}\n{added}"), (None, f"{added}\nNothing else has these words in a line")]
    found = by_id(lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: (row["text"], row["copy_of"]) for k, row in found.items()} == {
        1: (own, None), 2: ("", 1), 3: (rows[2][1], None), None: ("Nothing else has these words in a line", None)}


def test_copies_stay_whole_and_other_repeats_are_cut(spark):
    shared = [prose(k, 12) for k in range(20, 26)]
    own = [prose(k, n) for k, n in ((31, 40), (32, 40), (33, 8), (34, 90))]
    # The third mostly repeats lines of two others; the fifth is the fourth with another end.
    rows = [(1, "\n".join([*shared[:3], own[0]])), (2, "\n".join([*shared[3:], own[1]])),
            (3, "\n".join([*shared, own[2]])), (4, "\n".join([*shared[:2], own[3]])),
            (5, "\n".join([*shared[:2], own[3] + " and more"]))]
    cut = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    found = by_id(cut)
    assert {k: (row["text"], row["copy_of"]) for k, row in found.items()} == {
        1: (rows[0][1], None), 2: (rows[1][1], None), 3: (own[2], None), 4: (own[3], None), 5: (f"{own[3]} and more", 4)}
    kept = corpus_pipeline.distinct_documents(spark, cut, "")
    assert {row["doc_id"] for row in kept.collect()} == {1, 2, 3, 4} and kept.columns == ["doc_id", "text"]


def test_languages(spark, documents, nothing):
    endings = {"xx": "ung heit lich".split(), "yy": "tion eau oux".split()}

    def text(language, seed):
        chosen = random.Random(seed)
        return " ".join(chosen.choice("abdgklmnr") + chosen.choice("aeiou") + chosen.choice(endings[language])
                        for _ in range(40))
    rows = [(k, text(lang, k), lang) for k in range(120) for lang in ("xx", "yy")[k % 2:k % 2 + 1]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn(frame.where("doc_id < 80"))
    found = by_id(languages.predict(frame.where("doc_id >= 80"), model))
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows[80:])
    mixed = spark.createDataFrame([(1, text("xx", 1) + " " + text("yy", 2))], "doc_id long, text string")
    assert all(0.3 < share < 0.7 for share in languages.predict(mixed, model).first()["shares"].values())
    odd = by_id(languages.predict(documents, model))
    assert [odd[k]["lang_pred"] for k in (0, 1, 2)] == ["und"] * 3 and len(odd) == len(TEXTS)
    untaught = languages.predict(documents, languages.learn(nothing))
    assert {row["lang_pred"] for row in untaught.collect()} == {"und"}


def test_forward_backward_sums_over_all_paths():
    scores, moves = np.random.default_rng(1).normal(size=(4, 2)), np.array([[0.5, -1.0], [0.2, 0.3]])
    found, _ = languages.forward_backward(scores, moves, np.array([0, 4]))
    total = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[t, s] for t, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, s in enumerate(path):
            total[t, s] += weight
    assert np.allclose(found, total / total.sum(axis=1, keepdims=True))


def test_license_phrases_and_expressions(documents, nothing):
    found = licenses.scan_text("Under the MIT-License. CC BY-NC 4.0\nSPDX-License-Identifier: (MIT OR GPL-2.0) and ISC now")
    assert (found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == (2, 0, 4, "cc-by-nc,mit")
    assert found["labels"] == "cc-by-nc,gpl-2.0,isc,mit" and found["expressions"] == ["mit gpl-2.0 or isc and"]
    assert licenses.postfix("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert licenses.postfix("(a or b") == licenses.postfix("or a") == licenses.postfix("") == []
    assert by_id(licenses.license_scan(documents))[0]["n_words"] == 0
    assert licenses.license_scan(nothing).count() == 0


def test_separators_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(separators, "RUN", 2)
    chosen, rows, expected = random.Random(4), [], []
    for file in range(4):
        tokens, first = [chosen.randint(0, 3) for _ in range(50)], 0
        ends = [at for at, token in enumerate(tokens) if token == 0]
        for number, end in enumerate([*ends, len(tokens)]):
            if number < len(ends) or end > first:
                expected.append((file, number, first, end - first))
            first = end + 1
        cuts = sorted(chosen.choices(range(51), k=9))
        rows += [(file, k, np.array(tokens[a:b], "<u2").tobytes()) for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, 50]))]
    blocks = spark.createDataFrame(rows, "file long, block long, data binary")
    assert sorted(map(tuple, separators.token_counts(blocks, 0).collect())) == sorted(expected)
    assert separators.token_counts(blocks.limit(0), 0).count() == 0


def test_pseudonyms_keep_formats_and_links(spark, documents, nothing):
    # Made-up personal data.
    text = "olm.80@mail9.example.com +1 (956) 555-0122 4111 1111 1111 1111 4111111111111112 10.2.3.4 1984-02-29 2020-13-01"
    rows = spark.createDataFrame([(1, text), (2, "card 4111111111111111, 29.02.1984"), (3, None)], "doc_id long, text string")
    new = by_id(pseudonyms.pseudonymise(rows, "key"))
    mail, card, date = new[1]["text"].split(" ")[0], "".join(new[1]["text"].split(" ")[4:8]), new[1]["text"].split(" ")[10]
    assert re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.[a-z]{3}", mail) and new[1]["n_replaced"] == 5
    assert "4111111111111112" in new[1]["text"] and "2020-13-01" in new[1]["text"] and "1984-02-29" not in new[1]["text"]
    assert new[2]["text"] == f"card {card}, {'.'.join(date.split('-')[::-1])}" and new[3]["text"] is None
    assert sum(int(d) if k % 2 else int(d) * 2 - 9 * (int(d) > 4) for k, d in enumerate(card)) % 10 == 0
    numbers = spark.range(92 * 7).select(pseudonyms.permute_number(F.col("id"), 92, 7, F.lit("k"), "x").alias("n"))
    assert sorted(row["n"] for row in numbers.collect()) == [*range(92 * 7)]
    assert by_id(pseudonyms.pseudonymise(documents, "key"))[12]["text"] == TEXTS[12]
    assert pseudonyms.pseudonymise(nothing, "key").count() == 0


APPLES = "How many apples are left when a child eats 2 apples in 2 days from a basket of nine"


def test_credentials_are_replaced_to_their_end_in_any_case(spark):
    # Made-up credentials.
    long, phrase = "eyJh" + "Q7x." * 200, "four plain words here"
    texts = [f"token={long} end", f'TOKEN = "{long}" end', f'Password: "{phrase}" end']
    found = by_id(pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    new = found[0]["text"][6:-4]
    assert len(new) == len(long) and not any(long[k:k + 12] in new for k in range(len(long) - 11))
    assert found[1]["text"] == f'TOKEN = "{new}" end'
    assert re.fullmatch(r'Password: "[a-z]{4} [a-z]{5} [a-z]{5} [a-z]{4}" end', found[2]["text"])
    assert found[2]["text"] != texts[2] and [found[k]["n_replaced"] for k in range(3)] == [1, 1, 1]


def test_personal_data_in_more_formats(spark):
    # Made-up personal data and credentials, and prose that looks alike.
    values = ['client_secret: "blue-horse-7"', "api-key=abcd1234efgh", "12/31/1984", "1984-02-29T10:00:00Z", "123-45-6789",
              "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "2001:db8::ff00:42:8329", "password: swordfish", "{'token': 'a b c d'}",
              "DE89370400440532013000", "2001:0DB8:0:0:0:ff00:0042:8329"]
    prose = ["Our secret: nobody knows it", "from 12:30:45 to 13:00", "DE88 3704 0044 0532 0130 00", "000-12-3456", "max_tokens: none", "std::string x"]
    frame = spark.createDataFrame([(k, text, "s", 1) for k, text in enumerate(values + prose)], "doc_id long, text string, secret string, result int")
    done = pseudonyms.pseudonymise(frame, "the key itself")
    found = by_id(done)
    new = [found[k]["text"] for k in range(len(values))]
    assert [found[k]["n_replaced"] for k in range(len(found))] == [1] * len(values) + [0] * len(prose)
    assert all(a != b for a, b in zip(new, values)) and [found[len(values) + k]["text"] for k in range(len(prose))] == prose
    shapes = [r'client_secret: "[a-z]{4}-[a-z]{5}-\d"', r"api-key=[a-z]{4}\d{4}[a-z]{4}", r"\d\d/\d\d/19\d\d", r"19\d\d-\d\d-\d\dT10:00:00Z",
              r"\d{3}-\d\d-\d{4}", r"DE\d\d( \d{4}){4} \d\d", r"GB\d\d[A-Z]{4}\d{14}", r"([0-9a-f]{4}:){7}[0-9a-f]{4}", "password: [a-z]{9}",
              r"\{'token': '[a-z] [a-z] [a-z] [a-z]'\}"]
    assert all(re.fullmatch(shape, text) for shape, text in zip(shapes, new))
    assert new[10] == new[5].replace(" ", "") and new[11] == new[7]
    for account in (new[5].replace(" ", ""), new[6]):
        assert int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1
    assert "the key itself" not in done._jdf.queryExecution().toString() and done.columns == [*frame.columns, "n_replaced"]


def test_leaks_with_other_values(spark, documents, nothing):
    item = "A train leaves the old station with Alice on board and Alice travels 60 km in 2 hours before it stops for tea"
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, APPLES)], "item_id long, text string")
    texts = [item, "Say: " + item.replace("Alice", "Bob").replace("60", "75"), prose(9, 90),
             item.replace("Alice", "Bob", 1).replace("60", "75"), None, "", APPLES.replace("2 apples", "3 apples").replace("2 d", "5 d")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(decontaminate.leaks(frame, benchmark))
    assert {k: row["changed"] for k, row in found.items()} == {0: 0, 1: 2, 3: 2, 6: 2}
    assert {row["doc_id"] for row in decontaminate.without_leaks(frame, benchmark).collect()} == {2, 4, 5}
    assert decontaminate.leaks(documents, benchmark.limit(0)).count() == decontaminate.leaks(nothing, benchmark).count() == 0


def test_leaks_of_short_items_lists_and_long_quotes(spark):
    items = ["12 + 7 * 3 - 4 / 2 + 9 * 5 - 1 + 66 =", "We saw Ann Bea Cleo Dora Edith Flora Greta Hanna Ines", "Who wrote the seven letters?",
             prose(40, 90)]
    quote = " ".join(items[3].split()[30:44])
    texts = [f"Solve this: {items[0]} ?", f"Once {items[1]} there", "so who wrote the seven letters, then", f"{prose(41, 30)} {quote} {prose(42, 30)}",
             "Solve this: 13 + 8 * 2 - 5 / 3 + 1 * 4 - 2 + 67 =", "who wrote seven letters"]
    found = decontaminate.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((row["doc_id"], row["item_id"]) for row in found.collect()) == [(k, k) for k in range(4)]


def test_short_items_and_their_numbers(spark):
    items = ["Yes", "Not given", "How many legs do 7 spiders have", "What is 12 plus 30", "Who is Alice Smith now"]
    texts = ["yes, that is not given here", "Tell me how many legs do 9 spiders have?", "How many legs do 7 spiders have", "what is 13 plus 31",
             "so what is 12 plus 30 then", "Who is Bob Jones now", "Yes"]
    found = decontaminate.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in found.collect()) == [(1, 2, 1), (2, 2, 0), (4, 3, 0)]


def test_stages_keep_columns_with_helper_names(spark):
    names = ["limits", "kept", "flags", "text_hash", "m", "group_lang", "any", "component_id", "n_texts", "n"]
    rows = [(k, prose(60 + k, 60), "en", "web", *range(len(names))) for k in range(4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names))
    benchmark = spark.createDataFrame([(1, prose(99, 40))], "item_id long, text string")
    for stage in (quality.keep_good, lines.without_repeated_lines, jaccard.keep_one_of_each_group,
                  lambda d: decontaminate.without_leaks(d, benchmark)):
        done = stage(frame)
        assert sorted(map(tuple, done.select(frame.columns).collect())) == rows


def test_fences_change_slowly_with_a_groups_size(spark):
    def fence(own):
        rows = [(f"{'ab ' * 20}{'# ' * (k % 3)}", "en", "big") for k in range(300)]
        rows += [(f"{'abcdef ' * 20}{'# ' * (k % 9)}", "en", "small") for k in range(own)]
        found = quality.fences(spark.createDataFrame(rows, "text string, lang string, source string"))
        return found.where("group_source = 'small'").first()["limits"]
    few, more, many = fence(3), fence(198), fence(201)
    assert all(abs(more[name] - many[name]) < 0.05 * many[name] for name in quality.RATES)
    assert few["word_length"] < more["word_length"]


def test_tokens_equal_those_of_the_library(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    library = Tokenizer.from_file(path)
    found = by_id(bpe.decode(bpe.encode(documents, path), path))
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert hashlib.sha256(found[k]["ids"]).digest() == hashlib.sha256(np.array(ids, "<u4").tobytes()).digest()
        assert found[k]["text"] == library.decode(ids, skip_special_tokens=False)
    for k, row in by_id(bpe.round_trip(documents, path)).items():
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            found[k]["n_tokens"], hashlib.sha256(found[k]["ids"]).hexdigest(), hashlib.sha256(found[k]["text"].encode()).hexdigest())
    with open(path, encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.Vocabulary(file.read()))
    for text in ["a<|endoftext|>b", "ΑΣ İ's 12", "x\x1cy", "ab" * 400, "<|startoftext|>" * 2]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert bpe.encode(nothing, path).count() == 0


def test_lexicon_shares_endings(tmp_path):
    entries = {word.encode(): [k, k + 1][:k % 3] for k, word in enumerate(["", "a", "walked", "talked", "walks", "talks", "é"])}
    (tmp_path / "words").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "words"))
    places = lexicon.find([*entries, b"walk", b"walkedx", b"z"])
    assert places[-3:].tolist() == [-1] * 3 and len(lexicon.final) < 15
    assert [np.frombuffer(i, "<u4").tolist() for i in lexicon.ids_of(places[:-3])] == [*entries.values()]


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav><div class=ad>Buy"
            "</div><article><h1>A &amp; B</h1><p><b>One\n two<br><p>Three<aside>no</aside><form>no</form><div class='comments'>"
            "<p>me too</div></article><footer>&copy;</footer>")
    plain = "<div>Own words of page {0} that no other has {0}</div><div>Sign up now to get all our news in your mail</div>"
    rows = [(1, "http://a.org/1", page), (2, None, None), (3, "x", "")]
    rows += [(10 + k, f"http://b.org/{k}", plain.format(k * 7)) for k in range(4)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row["page_id"]: row["text"] for row in pages.main_text(frame).collect()}
    assert found == {1: "A & B\nOne two\nThree", 2: "", 3: ""} | {
        10 + k: f"Own words of page {k * 7} that no other has {k * 7}" for k in range(4)}
    assert pages.main_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize("start", ["<body class='has-sidebar'>", "<body><div class='layout sidebar'>", "<main class='comments-open'>"])
def test_layout_names_around_an_article(start):
    page = start + ("<div class='menu'>Home</div><article class='post nav-above'><p>One<div class='comments'><article>me too</article>"
                    "</div></article><nav>More</nav>")
    article, others = pages.page_blocks(page)
    assert "One" in article and not {"Home", "me too", "More"} & {*article}


def test_pages_without_an_article_keep_named_blocks(spark):
    rows = [(k, f"http://c.org/{k}", f"<body><div class='has-sidebar'><p>Own words of page {k}</div><div class='ad'>Buy this now</div>")
            for k in range(3)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row["page_id"]: row["text"] for row in found.collect()} == {k: f"Own words of page {k}" for k in range(3)}
