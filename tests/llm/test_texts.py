"""Operators over texts and pages, against libraries and brute force on small rows."""

import hashlib
import itertools
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tessera.llm import bpe, packing, pages, privacy, repeats, simhash, toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, JSON, WORDS = (os.path.join(FOLDER, f) for f in
                      ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = ["a", "b", "E", "th", "ing", " ", "  ", "\n", "\t", "\x1c", " ", "é", "日本", "'ll", "'s", "12", "!", "...",
         "́", "😀", "<|endoftext|>", "\r\n", "ab", "　"]


def odd_texts(n, parts=PARTS, most=40, seed=1):
    chance = random.Random(seed)
    return ["".join(chance.choices(parts, k=chance.randint(0, most))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_encoding_equals_tiktoken_and_decodes(spark):
    texts = [*odd_texts(500), None, "a" * 3000, "ab" * 2000, " " * 1500, "the" * 900 + "!"]
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.Merges.load(RANKS).ids, special_tokens={})
    coded = table(spark, texts).select("doc_id", bpe.encode("text", RANKS).alias("ids"))
    for row in coded.select("doc_id", "ids", bpe.decode("ids", RANKS).alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_token_counts_equal_the_tokenizer_and_prefixes_fit(spark):
    texts = [*odd_texts(300), None, "x" * 2000]
    library = Tokenizer.from_file(JSON)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for row in table(spark, texts).select("doc_id", bpe.token_counts("text", JSON, 7).alias("c")).collect():
        text = texts[row.doc_id] or ""
        assert row.c.n_tokens == count(text)
        if len(text) < 60:
            assert row.c.fit_chars == max(i for i in range(len(text) + 1) if count(text[:i]) <= 7)


def test_budgets_are_looked_up_in_prefix_tables(monkeypatch):
    counter = bpe.TokenCounter(bpe.Merges.load(JSON))
    for text in [*odd_texts(1500, most=12, seed=6), "  \n'll", "   'reé!!'s", "\n\n日本12ab"]:
        for chunk in bpe.CHUNK.findall(text.replace("<|endoftext|>", "")):
            assert counter.prefixes(chunk) == [counter.count(chunk[:k]) for k in range(len(chunk) + 1)]
    read, table = [], counter.merges.prefix_counts
    monkeypatch.setattr(counter.merges, "prefix_counts", lambda piece: read.append(len(piece)) or table(piece))
    text = "xyz" * 1000
    end = counter.fit(text, 500)
    assert sum(read) <= 2 * len(text) and counter.count(text[:end]) <= 500 < counter.count(text[:end + 1])


def test_packing_places_every_token_once(spark):
    texts = [*odd_texts(200, most=90), None, "long text " * 400]
    library = Tokenizer.from_file(WORDS)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    rows = packing.pack(table(spark, texts), WORDS, 2, 64).collect()
    left = Counter({i: len(own) for i, own in enumerate(ids)})
    places = {}
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert r.ids_crc32 == zlib.crc32(piece) and r.doc_tokens == len(ids[r.doc_id])
        left[r.doc_id] -= r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert not any(left.values())
    for own in places.values():
        ends = [sum(n for _, n in sorted(own)[:i]) for i in range(len(own) + 1)]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64
    assert len(places) * 64 < 1.1 * sum(map(len, ids))


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [(0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]


def test_fingerprints_and_groups_equal_brute_force(spark):
    chance = random.Random(4)
    base = [" ".join(chance.choices(["Red", "green", "blue", "x", "é"], k=60)) for _ in range(8)]
    texts = [*base, *(b + " end" for b in base), *base, "", None, " \t", "one", "One two"]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    codes = [fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (codes[i] ^ codes[j]).bit_count() <= 2)
                 for i in range(len(texts))]
    for row in simhash.near_duplicates(table(spark, texts), 3, 2).collect():
        assert row.fingerprint % 2 ** 64 == codes[row.doc_id] and row.component_id == group[row.doc_id]
    kept = simhash.deduplicate(table(spark, texts).unionByName(table(spark, texts)), 3, 2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_gray_index_finds_all_groups():
    chance = np.random.default_rng(0)
    for n, k in ((1, 1), (17, 2), (3000, 300)):
        codes = chance.integers(0, 2 ** 63, k, dtype=np.uint64)[chance.integers(0, k, n)]
        for _ in range(4):
            codes = codes ^ (np.uint64(1) << chance.integers(0, 64, n).astype(np.uint64))
        codes = np.unique(codes)
        near = np.bitwise_count(codes[:, None] ^ codes) <= 2
        label = np.arange(len(codes))
        while not np.array_equal(new := np.where(near, label, len(codes)).min(1), label):
            label = new
        assert len(codes) - len(simhash.GrayIndex(codes, 2).links()[0]) == len(set(label))


def test_repeated_windows_equal_brute_force(spark):
    chance = random.Random(2)
    passage = [f"w{i}" for i in range(30)]
    texts = []
    for i in range(40):
        own = [chance.choice("abcdefghij") + str(chance.randint(0, 999)) for _ in range(chance.randint(0, 50))]
        cut = chance.randint(0, len(own))
        start = chance.randint(0, 12)
        texts.append(" \n".join(own[:cut] + passage[start:start + chance.randint(10, 18)] * chance.randint(0, 2) + own[cut:]))
    texts += [None, "", "same " * 60, texts[0], texts[0]]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + 14]) for w in words for i in range(len(w) - 13))
    for row in repeats.remove_repeats(table(spark, texts), 14).collect():
        own = words[row.doc_id]
        gone = {j for i in range(len(own) - 13) if seen[tuple(own[i:i + 14])] > 1 for j in range(i, i + 14)}
        assert row.deduplicated.n_words == len(own) and row.deduplicated.n_removed == len(gone)
        assert row.deduplicated.kept == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_identifiers_equal_plain_patterns(spark):
    # Made up for this test: no real addresses or cards.
    parts = ["a@b.com", "a", "@", ".", "x_y", "%", "-", " ", "1", "23", "4111 1111 1111 1111", "+1 (555) 123-4567", "+",
             "10.0.0.1", "256.1.1.1", "é", "😀", "c.d", "5555-5555-5555-4444"]
    texts = [*odd_texts(800, parts, 14), None, "9" * 5000, "a." * 3000 + "@"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or (8 <= len(digits) <= 15 if kind == "phone" else
                                   all(int(p) <= 255 for p in value.split(".")))
    for row in privacy.find_identifiers(table(spark, texts)).collect():
        for kind, pattern in patterns.items():
            assert [(s.start, s.end) for s in row[kind]] == [
                m.span() for m in re.finditer(pattern, texts[row.doc_id] or "") if valid(kind, m[0])]


def test_terms_that_give_an_address_away_are_removed(spark):
    # The person and address are made up for this test.
    texts = [f"in {w} met Zarquon at bob@example.org about {w} things" for w in "red green blue black white".split()]
    texts += [f"we met and talked about plain things in room {i}" for i in range(60)] + [None]
    rows = {r.doc_id: r.text for r in privacy.sanitise(table(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[len(texts) - 1] is None and rows[9] == texts[9]
    assert all("Zarquon" not in rows[i] and "[email]" in rows[i] and "things" in rows[i] for i in range(5))


def test_texts_are_not_shuffled_to_find_terms(spark, monkeypatch):
    # The name is made up for this test.
    docs = table(spark, ["ask Zarquon now", "ask Zarquon now", "nobody here", "", "zarquon"])
    terms = spark.createDataFrame([("zarquon", "[term]")], "word string, label string").selectExpr("xxhash64(word) AS term", "label")
    plans, write = {}, privacy.materialize
    monkeypatch.setattr(privacy, "materialize", lambda df, purpose: plans.update(
        {purpose: df._jdf.queryExecution().sparkPlan().toString()}) or write(df, purpose))
    found = sorted([(s.start, s.end, s.value) for s in r.term] for r in privacy.find_terms(docs, terms).collect())
    assert found == [[(0, 7, "[term]")], [(4, 11, "[term]")]]
    assert "Join" in plans["personal-data-spans"] and "Aggregate" not in plans["personal-data-spans"]


def test_telling_terms_are_removed_from_every_text(spark):
    # The person and address are made up for this test.
    plain = "we met and talked about plain things in a room and then went home again for the rest of the day"
    texts = [f"Zarquon {w}: {plain}, {w} bob@example.org {w}" for w in "red green blue black white".split()]
    texts += [f"{plain} {i}" for i in range(60)] + ["We met ZARQUON, Zarquon and zarquon@plain.org"]
    rows = {r.doc_id: r.text for r in privacy.sanitise(table(spark, texts)).collect()}
    assert rows[0] == f" red: {plain}, red [email] red" and rows[65] == "We met ,  and [email]"
    assert all(rows[i] == texts[i] for i in range(5, 65))


def test_ordinary_and_template_words_stay_and_short_names_go(spark):
    # People and addresses are made up for this test.
    chance = random.Random(12)
    words = ["".join(chance.choices("abcdefgh", k=4)) for _ in range(3000)]
    some = lambda n: " ".join(w.capitalize() if chance.random() < 0.2 else w for w in chance.choices(words, k=n))
    texts = [f"{some(12)} desk {i} of our branch, {some(3)} write to help@example.org {some(9)}" for i in range(6)]
    texts += [f"{some(9)} with Li Wu, wu.li@example.net, {some(9)}" for _ in range(6)] + ["The desk of another branch, said Li."]
    texts += [some(1500) + f" by anna{i % 5}@example.com {some(1500)}" for i in range(40)] + [some(30) for _ in range(150)]
    rows = {r.doc_id: r.text for r in privacy.sanitise(table(spark, texts)).collect()}
    assert all("desk" in rows[i] and "branch" in rows[i] and "[email]" in rows[i] for i in range(6))
    assert not any(re.search("Li|Wu", rows[i]) for i in range(6, 13)) and rows[12].startswith("The desk of another branch")
    hidden = lambda text: re.sub(r"[\w.]+@[\w.]+", "[email]", text)
    assert all(rows[i] == hidden(texts[i]) for i in range(13, len(texts)))


def test_names_written_small_are_removed(spark):
    # The person and address are made up for this test.
    colours = "red green blue black white".split()
    texts = [f"the {a} zarquon {b} wrote from bob@example.org" for a, b in zip(colours, colours[1:] + colours[:1])]
    texts += [f"the plain things in room {i} were never wrote from home" for i in range(60)] + ["we met zarquon again"]
    rows = {r.doc_id: r.text for r in privacy.sanitise(table(spark, texts)).collect()}
    assert rows[0] == "the red  green wrote from [email]" and rows[65] == "we met  again"
    assert all(rows[i] == texts[i] for i in range(5, 65))


def test_terms_that_reveal_a_part_are_generalised(spark):
    # The person and address are made up for this test.
    texts = [f"{w} Zarquon {w} bob@example.org {w}" for w in "red green blue black white grey".split()]
    texts += [f"Zarquon sells plain things in room {i}" for i in range(9)] + [f"we talked in room {i}" for i in range(285)]
    rows = {r.doc_id: r.text for r in privacy.sanitise(table(spark, texts)).collect()}
    assert rows[0] == "red [term] red [email] red" and rows[14] == "[term] sells plain things in room 8"
    assert all(rows[i] == texts[i] for i in range(15, 300))


def test_very_many_identifiers_in_one_text(spark):
    text = " ".join(f"10.{i // 65536}.{i // 256 % 256}.{i % 256}" for i in range(40_000))
    start = time.monotonic()
    row = privacy.sanitise(table(spark, [text])).first()
    assert row.text == " ".join(["[ip]"] * 40_000) and time.monotonic() - start < 60


def test_misspelt_terms_are_found_within_one_edit():
    lexicon = toxicity.Lexicon()
    for term in ("nasty", "vile"):
        lexicon.add(term)
    lexicon.add("grum", stem=True)
    found = {w: lexicon.edits(w) for w in "nasty nastyy nsty naxty nazxy vile vyle grumpf grup".split()}
    assert found == {"nasty": 0, "nastyy": 1, "nsty": 1, "naxty": 1, "nazxy": None, "vile": 0, "vyle": None,
                     "grumpf": 0, "grup": None}


def test_toxicity_is_learned_from_labels(spark):
    chance = random.Random(3)
    plain = [f"word{i}" for i in range(60)]
    texts, labels = [], []
    for i in range(300):
        toxic = i % 5 == 0
        words = chance.choices(plain, k=20) + ["nasty", "grubby"] * toxic
        chance.shuffle(words)
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    texts += [None, "", "you nassty grubbby one", 'he said "nasty" word1 word2']
    model = toxicity.train(table(spark, texts), spark.createDataFrame(labels[:200], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in table(spark, texts).select("doc_id", model.score("text").alias("score")).collect()}
    assert all((scores[i] > 0.5) == bool(toxic) for i, toxic in labels[200:])
    assert 0 <= scores[300] == scores[301] < 0.5 and scores[303] < 0.5
    # Marks without a partner, put in front for this test, quote nothing.
    toxic = [texts[i] for i, label in labels[200:] if label]
    for stray in ('a 12" board ', 'cut off" ', '"He came.\n\n"He saw.\n\n', "„", "word» "):
        marked = table(spark, [stray + text for text in toxic]).select(model.score("text").alias("score"))
        assert all(r.score > 0.5 for r in marked.collect())


def test_only_pairs_of_marks_quote():
    quoted = lambda text: [w for i, w in enumerate(toxicity.WORD.findall(text)) if i in toxicity.quoted_words(text)]
    assert quoted('a 12" b "c d" e ("f"), g') == ["c", "d", "f"]
    assert quoted("„a“ b “c” d « e » f »g« h") == ["a", "c", "e", "g"]
    assert quoted('"a b\n\n"c d" e 3"x4" f "g') == ["c", "d"]
    assert quoted('"' + "a " * 40 + 'b" c') == []


def test_page_text_without_the_parts_around_it(spark):
    page = """<html><head><title>x</title></head><body><header>Site name</header><nav><ul><li><a>Home</a><li>News</ul></nav>
    <div id="cookie-notice">We use cookies on this site.</div><article><h1>A  title</h1><p>First &amp; long<br>paragraph.
    <div class="ad">Buy our things now.</div><p>Second <a href=x>link</a>.</p><form><p>Subscribe here</p></form>
    <section id="comments"><p>Great text, I liked it a lot.</p></section></article>
    <aside class="sidebar"><p>Related stories</p></aside><footer>&copy; us</footer><script>var x="<p>no</p>"</script>"""
    rows = [(0, page), (1, None), (2, ""), (3, "<<<>&#x;"), (4, "<div>" * 3000 + "deep")]
    frame = spark.createDataFrame(rows, "page_id long, html string")
    text = {r.page_id: r.text for r in frame.select(
        "page_id", pages.main_text("html", pages.train(frame)).alias("text")).collect()}
    assert text[0] == "A title\nFirst & long paragraph.\nSecond link."
    assert text[1] == text[2] == "" and len(text) == 5


#: Made-up layouts with the text that a reader would take for the article.
LAYOUTS = [
    ("<title>x</title><meta charset=utf-8><h1>Left open</h1><p>The head and the body have no tags of their own.", None),
    ("<html><head><title>x</title><p>No end of the head, and some words of text after it.",
     "No end of the head, and some words of text after it."),
    ("""<body><div class="with-sidebar"><h1>Wrapped</h1><p>The wrapper says that the page has a sidebar.</p></div>
     <div class="sidebar"><ul><li><a href=x>Elsewhere</a></ul></div>""", "Wrapped\nThe wrapper says that the page has a sidebar."),
    ("""<nav><a href=/>Home</a></nav><article><div class="header"><h1>A title</h1></div><p>And its text.</p></article>""",
     "A title\nAnd its text."),
    ("<article><h1>Many replies</h1><p>One text.</p><section class=comments>" + "<p>I agree with every word of this.</p>" * 40
     + "</section></article>", "Many replies\nOne text."),
]


def test_page_layouts(spark):
    # Pages that name an advert in words of their own outside the article teach what the name means.
    teach = "<div class=zzpromote>Buy it.</div><article><h1>News</h1><p>Long text of the article.</p></article>"
    own_name = "<article><h1>News</h1><p>Text.</p><div class=zzpromote>Buy it now.</div></article>"
    frame = spark.createDataFrame([(f"{teach}<!--{i}-->",) for i in range(300)], "html string")
    model = pages.train(frame)
    for html, text in [*LAYOUTS, (own_name, "News\nText.")]:
        assert model.text(html) == (text or "Left open\nThe head and the body have no tags of their own."), html


def test_marginals_equal_enumeration():
    model = pages.ContentModel({("word:ad", 0): 30.0, ("size:5", 1): 80.0, ("links:0", 1): 90.0, ("size:4", 0): 50.0})
    for html, _ in LAYOUTS[:4]:
        nodes = pages.Page(html).nodes
        odds, edges = model.potentials(nodes)
        total, yes = 0.0, np.zeros(len(nodes))
        for state in itertools.product((0, 1), repeat=len(nodes)):
            weight = np.prod([1 / (1 + np.exp(-x if k else x)) for x, k in zip(odds, state)])
            weight *= np.prod([edges[i][state[n.parent]][state[i]] for i, n in enumerate(nodes) if i])
            total, yes = total + weight, yes + weight * np.array(state)
        assert np.allclose(model.marginals(nodes), yes / total)


def test_words_encoded_by_pieces_equal_the_tokenizers_own():
    words = ["Don't", "we'LL,", "x2024!!", "ÉCOLE", "Straße×2", "İstanbul", "ΟΔΟΣ", "été", "ª1º", "٣٤", "ﬁn",
             "<|endoftext|>", "a<|EndOfText|>b", "''s", "日本語", "🙂", "\x00", "..."]
    tokenizer = packing.WordTokenizer(WORDS)
    assert tokenizer.pattern is not None
    expected = [np.array(tokenizer.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert tokenizer.ids(words) == expected
    assert tokenizer.ids([" ".join(words)]) == [b"".join(expected)]
