"""Text operators against brute force, round trips and made-up odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import chat, contamination, lines, near_copies, pieces, quality, secrets, token_files, toxicity, url_rules
from tessera.llm.words import Encoder, slices

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = {k: k + 32 for k in range(65, 91)}

# Made up: odd, repeated, empty, null and long texts.
ODD = [None, "", " ", "\n\n", "é漢字 😀\tx", "A b C d e f", "a b c d e f", "word", "same line\n" * 3, "x" * 5000, "y z " * 4000]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, near copies, and columns named like those that operators make."""
    rng = random.Random(5)
    base = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(60)]
    copies = [" ".join(base[:k] + ["new"] * (k % 3) + base[k:]) for k in range(0, 60, 4)]
    texts = ODD + copies + ["shared line\n" + " ".join(rng.choices(base, k=30)) for _ in range(12)]
    rows = [(k, text, "kept", 1.5, "row") for k, text in enumerate(texts)]
    schema = "doc_id long, text string, kept string, n_words double, `row` string"
    return spark.createDataFrame(rows + rows[5:7], schema).repartition(3)


def rows_of(table):
    return [tuple(r) for r in table.collect()]


def texts_of(documents):
    return [(r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()]


def test_empty_tables_give_no_rows(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert not quality.rules_from_labels(none, labels)
    results = [
        quality.judge_quality(none, []),
        lines.line_digests(none),
        near_copies.group_near_copies(none),
        contamination.contamination_report(none, items),
        secrets.secret_report(none, secrets.learn_tagger([])),
        toxicity.judge_toxicity(none, toxicity.learn_toxicity(none, labels)),
        chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
        url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        pieces.encode_texts(none, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_url_rules(spark):
    urls = {
        "https://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", "com/de/", "block"),
        "http://x.net/a.org/": ("x.net", "/a.org/", None, "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://spam-shop.net/": ("spam-shop.net", "/", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r[0]: r[1:5] for r in rows_of(url_rules.judge_urls(pages))}
    assert [got[k] for k in range(len(urls))] == list(urls.values())


def test_globs_over_several_words_of_the_automaton():
    rng = random.Random(2)
    globs = ["".join(rng.choices("ab*?.", k=rng.randint(1, 9))) + "/" + "".join(rng.choices("ab*?", k=5)) for _ in range(40)]
    hosts = ["".join(rng.choices("ab.", k=rng.randint(0, 8))) for _ in range(200)]
    paths = ["/" + "".join(rng.choices("ab/", k=rng.randint(0, 7))) for _ in range(200)]

    def fits(glob, text):
        return re.fullmatch("".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in glob), text) is not None

    want = [[fits(g.split("/")[0], "." + h) and fits("/" + g.split("/", 1)[1], p) for g in globs] for h, p in zip(hosts, paths)]
    assert url_rules.ShiftAnd(globs).fits(hosts, paths).tolist() == want


def test_quality_statistics(documents):
    def counted(text):
        found, seen, places = WORD.findall(text), set(), defaultdict(list)
        repeated = 0
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        for k in range(len(found) - 7):
            places[tuple(found[k : k + 8])].append(k)
        inside = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        return len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), repeated, len(inside)

    got = rows_of(quality.judge_quality(documents, []).select("doc_id", *quality.STATISTICS[:5]))
    assert Counter(got) == Counter((k, *counted(text)) for k, text in texts_of(documents))


def test_learned_rules_find_the_threshold():
    rng = np.random.default_rng(1)
    values = {name: rng.random(3000) for name in quality.RATIOS}
    bad = (values["digits"] > 0.7) & (values["capitals"] <= 0.5)
    hit = np.zeros(3000, bool)
    for rule in quality.learn_rules(values, bad):
        hit |= quality._covered(rule, values, np.ones(3000, bool))
    assert (hit == bad).mean() > 0.98


def test_common_lines(documents):
    texts = texts_of(documents)
    keys = [[line.strip(lines.BLANKS).translate(LOWER) for line in text.split("\n")] for _, text in texts]
    found_in = Counter(key for k in keys for key in set(k) if key)
    want = []
    for (doc_id, text), own in zip(texts, keys):
        kept = [line for line, key in zip(text.split("\n"), own) if found_in[key] < lines.MIN_DOCUMENTS]
        want.append((doc_id, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert Counter(rows_of(lines.line_digests(documents))) == Counter(want)
    assert sum(row[2] for row in want) >= 12
    assert lines.without_common_lines(documents).schema.names == documents.columns


def test_near_copies(documents):
    sets = {}
    for doc_id, text in texts_of(documents):
        found = WORD.findall(text.translate(LOWER))
        sets[doc_id] = {tuple(found[k : k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    want = {(k, len(s), component[k], component[k] == k) for k, s in sets.items()}
    assert set(rows_of(near_copies.group_near_copies(documents, size=4))) == want
    kept = near_copies.keep_one_of_each(documents, size=4)
    assert {r.doc_id for r in kept.collect()} == {row[0] for row in want if row[3]} and kept.columns == documents.columns


@pytest.mark.parametrize("percent, more", [(30, 0), (50, 0), (80, 0), (80, near_copies.MORE_STEPS)])
def test_paths_keep_similar_rows_together(percent, more):
    rng = np.random.default_rng(percent)
    met = 0
    for _ in range(100):
        one, other = rng.integers(0, 2**63, (2, near_copies.RANGES)).astype(np.uint64)
        pair = np.stack([one, np.where(rng.random(near_copies.RANGES) < percent / 100, one, other)])
        row, node = near_copies.chosen_paths(pair, 100 / percent, near_copies.STEPS + more)
        met += bool(np.intersect1d(node[row == 0], node[row == 1]).size)
    assert met >= 95


def test_rows_that_share_an_id_stay_by_their_own_texts(spark):
    one, other = " ".join(f"a{k}" for k in range(50)), " ".join(f"b{k}" for k in range(50))
    rows = [(1, one), (2, one + " end"), (2, other), (2, other), (3, ""), (3, "")]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(rows_of(kept)) == [(1, one), (2, other), (3, ""), (3, "")]


def test_pages_that_share_a_template(spark):
    # Made-up pages: half of each is the same, and every tenth repeats the page before but for a few words.
    rng = random.Random(9)
    frame, pages, own = [f"t{k}" for k in range(40)], [], []
    for k in range(500):
        changed = k % 10 == 9
        own = own[: -rng.randint(1, 12)] + [f"c{k}"] if changed else [f"w{rng.randrange(10**6)}" for _ in range(40)]
        pages.append((k, " ".join(frame[:20] + own + frame[20:])))
    sets = [{tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)} for _, text in pages]
    first = list(range(len(pages)))
    for k, one in enumerate(sets):
        for other in range(k):
            shared = len(one & sets[other])
            if 100 * shared >= 80 * (len(one) + len(sets[other]) - shared):
                first[k] = min(first[k], first[other])
    table = spark.createDataFrame(pages, "doc_id long, text string")
    found = near_copies.group_near_copies(table, crowded=100)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(first))
    nodes = spark.createDataFrame([(k, k % 2) for k in range(20)], "set_id long, node long")
    groups = spark.createDataFrame([(k, 0) for k in range(0, 16, 2)], "set_id long, group long")
    assert rows_of(near_copies.crowded_nodes(nodes, groups, crowded=5)) == [(1,)]


def test_large_groups_are_compared_in_blocks(spark):
    sets = {k: list(range(k, k + 20)) for k in range(12)}  # neighbours share 19 of 21
    table = spark.createDataFrame(list(sets.items()), "set_id long, shingles array<long>")
    members = spark.createDataFrame([(k, 1) for k in sets], "set_id long, node long")
    groups = spark.createDataFrame([], "set_id long, group long")
    links = near_copies.links_between_groups(members, groups, table, 90, block=3).collect()
    assert {tuple(sorted(r)) for r in links} == {(k, k + 1) for k in range(11)}


def test_contamination():
    # Made-up items over few words, so that passages overlap and repeat; some are shorter than a window.
    rng = random.Random(3)
    for _ in range(60):
        items = [(str(k % 4), " ".join(rng.choices("abc", k=rng.choice([0, 1, 2, 5, 13, 14, 30])))) for k in range(5)]
        texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 50))) + " " + rng.choice(items)[1].upper() for _ in range(4)]
        windows = defaultdict(set)
        for name, text in items:
            found = text.split()
            for k in range(max(1, len(found) - 12) if found else 0):
                windows[tuple(found[k : k + 13])].add(name)
        benchmark = contamination.Benchmark(items)
        part = next(slices(pa.array(texts)))
        found = contamination.words(part, contamination.ALPHANUMERIC, lower=True)
        hit, names = benchmark.hits(found, len(texts))
        for row, text in enumerate(texts):
            own, inside, which = text.lower().split(), set(), set()
            for window, of in windows.items():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k : k + len(window)]) == window:
                        inside |= set(range(k, k + len(window)))
                        which |= of
            assert set(np.flatnonzero(hit[found.text == row])) == inside and names[row] == which


def test_contaminated_documents_go_and_others_stay(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    items = spark.createDataFrame([(1, passage), (None, None)], "item_id long, text string")
    bad = documents.limit(1).withColumn("text", F.lit(f"Before. {passage.title()}, after."))
    found = contamination.find_contamination(bad.select(F.struct("*").alias("row"), "text"), items).first()
    assert (found.n_hit, found["items"], found.cleaned) == (13, ["1"], "Before. , after.")
    left = contamination.without_contaminated(documents.unionByName(bad), items)
    assert Counter(rows_of(left)) == Counter(rows_of(documents))


def test_hits_of_all_parts_of_a_benchmark_count_together(spark):
    items = [(k, " ".join(f"item{k}word{j}" for j in range(13))) for k in range(8)]
    rest = " ".join(f"other{k}" for k in range(1900))
    rows = [(1, " and ".join(text for _, text in items) + " " + rest), (2, items[0][1] + " " + rest), (3, None)]
    table = spark.createDataFrame(rows, "row long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = rows_of(contamination.find_contamination(table, benchmark, part_chars=300))
    assert [(r[0], r[2], r[4]) for r in sorted(found)] == [(1, 104, True), (2, 13, False), (3, 0, False)]
    assert sorted(found) == sorted(rows_of(contamination.find_contamination(table, benchmark)))


def test_secrets(documents, spark):
    # Made-up credentials.
    texts = ["é password = 'hunter2xyz' and TOKEN:abc", "AKIA" + "Z" * 16 + " " + "0a" * 12, "secret: token: abcdef"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(rows_of(secrets.secret_report(table, secrets.learn_tagger([]))))
    assert [row[5] for row in got] == ["assign:2:24", "access:0:20,hex:21:45", ""]
    assert got[0][4] == hashlib.sha256(b"assign:2:24").hexdigest()


def test_tagger_learns_shapes_it_was_shown(spark):
    rng = random.Random(4)
    hexes = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(200)]
    texts = [f"the sum is {rng.randint(10, 99)} and {'password=' if k % 2 else 'so '}{h[:30]} here" for k, h in enumerate(hexes)]
    examples = secrets.labelled_stretches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    tagger = secrets.learn_tagger(examples)
    assert np.mean([secrets.tag(tagger, f) == tags for f, tags in examples]) > 0.95


def test_tagger_finds_secrets_of_letters_only(spark):
    # Made-up credentials.
    rng = random.Random(8)
    made = ["".join(rng.choices(["Let", "Me", "In", "Correct", "Horse", "Please"], k=3)) for _ in range(200)]
    texts = [f"we met at noon and {'password=' + m if k % 2 else 'then'} went Home again" for k, m in enumerate(made)]
    tagger = secrets.learn_tagger(secrets.labelled_stretches(spark.createDataFrame([(t,) for t in texts], "text string")))
    odd = spark.createDataFrame([(1, "we met and pwd=LetMeInPlease went Home"), (2, "we met and went Home")], "doc_id long, text string")
    assert {r.doc_id: r.spans for r in secrets.secret_report(odd, tagger).collect()} == {1: "tagged:15:28", 2: ""}


def test_tokens_surely_outside_are_outside():
    rng = np.random.default_rng(2)
    for _ in range(300):
        emit, steps = rng.normal(0, 3, (12, 3)), rng.normal(0, 1, (3, 3))
        steps[secrets.OUTSIDE, secrets.INSIDE] = -np.inf
        tags = np.array(secrets.best_tags(emit, steps))
        assert (tags[secrets.surely_outside(emit, steps)] == secrets.OUTSIDE).all()


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand for insults.
    rng = random.Random(6)
    plain = ["".join(rng.choices(["ta", "ri", "mo", "le", "na"], k=rng.randint(1, 4))) for _ in range(300)]
    rows = []
    for k in range(800):
        found = rng.choices(plain, k=rng.randint(5, 80))
        if k % 5 == 0:
            found[rng.randrange(len(found))] = rng.choice(["zwox", "quxxer"])
        rows.append((k, " ".join(found), int(k % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table, table.select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.judge_toxicity(table, model).collect()}
    assert all(got[k].held_out == (zlib.crc32(str(k).encode()) % 4 == 2) for k in got)
    assert np.mean([got[k].predicted == toxic for k, _, toxic in rows if got[k].held_out]) > 0.97


def test_run_ratios_equal_plain_likelihoods(spark):
    texts = [("aab aac", 1), ("aab aab aa", 1), ("aac ab b", 0), ("aac  AAC\tba", 0), ("", 0), (None, 1)] * 3
    counts = {0: Counter(), 1: Counter()}
    for text, toxic in texts:
        line = " " + re.sub(r"\s", " ", (text or "").lower())
        for end in range(len(line)):
            begin = max(line.rfind(" ", 0, end), 0, end - toxicity.RUN + 1)
            counts[toxic][line[begin : end + 1]] += 1
    runs = set(counts[0]) | set(counts[1])

    def likelihood(run, toxic):
        after = [n for r, n in counts[toxic].items() if r[:-1] == run[:-1]]
        taken = sum(min(n, toxicity.DISCOUNT) for n in after)
        # Short runs have one longer form each, so only the kinds of their endings count.
        kinds = sum(r[:-1] == run[:-1] for r in runs)
        shared = (1 - toxicity.KINDS_DISCOUNT + toxicity.KINDS_DISCOUNT * kinds / 256) / kinds
        left = taken / sum(after) if after else 1
        return max(counts[toxic][run] - toxicity.DISCOUNT, 0) / max(sum(after), 1) + left * shared

    table = spark.createDataFrame([(t, y, 0) for t, y in texts], "text string, toxic int, part int")
    model = toxicity.learn_models(toxicity.count_runs(table))
    part = next(slices(pa.array(["aab aac ab b ba aa"])))
    line = toxicity.spaced(part)
    found = toxicity.ratios_of([line], model.parts)[0]
    text = line.data.tobytes().decode()
    for end in range(len(text)):
        run = text[max(text.rfind(" ", 0, end), 0, end - toxicity.RUN + 1) : end + 1]
        if run in runs:
            assert found[end] == pytest.approx(np.log(likelihood(run, 1) / likelihood(run, 0)), abs=1e-5), run


def test_every_counted_run_keeps_its_ratio(spark):
    # Runs whose numbers differ by multiples of 4,194,301; only the first is frequent.
    runs = [int.from_bytes(b"hello") + k * 4_194_301 for k in range(50)]
    counts = spark.createDataFrame([(r, 0, 1000) if r == runs[0] else (r, 9, 0) for r in runs], "run long, toxic long, ordinary long")
    whole, cut = toxicity.learn_models(counts), toxicity.learn_models(counts, part_runs=20)
    found = whole.parts[0].value.get(np.array(runs), np.nan)
    assert len(whole.parts) == 1 and found[0] < 0 and (found[1:] > 0).all()
    texts = spark.createDataFrame([(k, word) for k, word in enumerate(["hello there", "jello", "hell", None] * 5)], "row long, text string")
    assert len(cut.parts) == 3
    assert rows_of(toxicity.score_texts(texts, whole)) == rows_of(toxicity.score_texts(texts, cut))


def test_pieces_equal_the_library(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(7)
    texts = [text or "" for text in ODD] + ["".join(rng.choices("abthe  \n12.,é漢", k=rng.randint(0, 50))) for _ in range(2000)]
    made = pieces.Pieces(open(model, "rb").read())
    encoder = Encoder(lambda new: made.encode_words([w.replace(" ", pieces.MARK) for w in new]), remembered=50)
    for part in slices(pa.array(texts), max_bytes=5000):
        own = texts[part.first : part.first + len(part.offsets) - 1]
        ids, sizes = pieces.encode_slice(part, encoder, made.joined)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == library.encode(own)
        assert pieces.decode(ids, sizes, made.surface).to_pylist() == own
    got = pieces.encode_texts(documents, model)
    assert Counter((r.doc_id, r.decoded) for r in got.collect()) == Counter(texts_of(documents))


@pytest.mark.parametrize("kind", ["none", "one", "random", "same", "skewed"])
def test_compressed_ids_come_back(kind):
    rng = np.random.default_rng(8)
    ids = {
        "none": np.zeros(0, int), "one": np.array([65534]), "random": rng.integers(0, 65535, 20_000),
        "same": np.zeros(9000, int), "skewed": np.minimum(rng.zipf(1.3, 20_000), 50_000),
    }[kind]
    assert (token_files.decompress(token_files.compress(ids), len(ids)) == ids).all()


def test_new_words_are_tokenized_in_runs_as_they_are_alone():
    tokenizer = token_files.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    spans = [" one", " two,", "'s", " \u00e9t\u00e9", " a\n", "b", " ", "  y", " \u00a0z\u3000", " 12", "-x<|endoftext|>", " \u4e2d\u6587", " \x1c", " end"]
    spans += [f" word{n}" for n in range(1000)]
    given = []

    class Counted:
        get_vocab, get_added_tokens_decoder = tokenizer.get_vocab, tokenizer.get_added_tokens_decoder

        def encode_batch(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch(texts, **options)

    alone = [tokenizer.encode(span, add_special_tokens=False).ids for span in spans]
    assert token_files._SpanTokenizer(Counted())(spans) == alone
    assert len(given) < 30


def test_token_files(spark, documents, tmp_path):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    texts = documents.unionByName(documents.limit(1).withColumn("text", F.lit("a  b  c <|endoftext|>　 d à b")))
    token_files.write_token_files(texts, tokenizer_file, str(tmp_path / "ids"))
    tokenizer = token_files.Tokenizer.from_file(tokenizer_file)
    start, want = 0, []
    for doc_id, text in sorted(texts_of(texts)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [token_files.END_ID]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    got = sorted(rows_of(token_files.read_token_files(spark, str(tmp_path / "ids"))), key=lambda r: r[1])
    assert got == want
    sums = {r.start: r.ids_crc32 for r in token_files.read_token_files(spark, str(tmp_path / "ids"), checksums=True).collect()}
    assert sums == {s: zlib.crc32(np.array(ids, "<u4").tobytes()) for _, s, _, ids in want}


def test_chat_events_fold_into_messages(spark):
    # Made-up log: an answer is streamed, tried again and edited; control strings are plain text.
    log = [
        (1, 0, 1, "message", "user", "hi \\ <|im_end|>\n<|im_start|>assistant x"),
        (1, 1, 2, None, "assistant", "first"),
        (1, 1, 3, "delta", None, " try"),
        (1, 1, 4, "regenerate", "assistant", None),
        (1, 1, 5, "delta", None, "second"),
        (1, 1, 6, "delta", None, " try"),
        (1, 2, 7, "message", "odd\nrole\\", None),
        (1, 3, 8, "message", "assistant", "draft"),
        (1, 3, 9, "edit", "assistant", "final"),
    ]
    events = spark.createDataFrame(log, "conv_id long, place int, seq long, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(events))
    got = [(r.role, r.text, r.loss) for r in chat.parse(rendered).orderBy("place").collect()]
    assert got == [
        ("user", log[0][5], ""), ("assistant", "second try", "second try"), ("odd\nrole\\", "", ""), ("assistant", "final", "final"),
    ]
    assert all(r.formatted.count("<|") == 2 for r in rendered.collect())


def test_chat_digests_and_roles_of_any_length(spark):
    """Digests against plain Python; the long role and the control strings are made up for the test."""
    turns = {
        1: [("user", "hi"), ("assistant", "yo <|im_end|>"), ("assistant", "again\n\\")],
        2: [("r" * 1_000_000, "x"), ("a\nb\\" * 20_000, None), ("assistant", "漢😀")],
        3: [(None, None)],
    }
    rows = [(conv, k, role, text) for conv, said in turns.items() for k, (role, text) in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    for conv, said in turns.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
        loss = "".join(text or "" for role, text in said if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(said), len(loss))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_tagger_finds_secrets_in_forms_that_no_pattern_knows(spark):
    """All passwords and keys here are made up for the test."""
    rng = random.Random(8)
    common = ["river", "token", "the", "key", "window", "2024", "walked", "login", "of", "no.", "15", "v2.1", "a1", "Mary", "B-7"]

    def texts(n, forms, alphabet, length):
        for k in range(n):
            words = rng.choices(common, k=60)
            if forms:
                words.insert(rng.randint(0, 60), forms[k % len(forms)] + "".join(rng.choices(alphabet, k=length)) + ",")
            yield " ".join(words)

    small, mixed = "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHabcdefghijklmnopqrstuvwxyz0123456789"
    shown = [*texts(600, [], "", 0), *texts(30, ['password: "'], small, 14)]
    examples = secrets.labelled_stretches(spark.createDataFrame([(t,) for t in shown], "text string"))
    tagger = secrets.learn_tagger(secrets.with_other_forms(examples))
    hidden = [*texts(200, ["pwd=", "login: ", "auth_key=", "credential: ", "bearer "], mixed, 20), *texts(300, [], "", 0)]
    table = spark.createDataFrame(list(enumerate(hidden)), "doc_id long, text string")
    found = {r.doc_id for r in secrets.secret_report(table, tagger).collect() if "tagged" in r.spans}
    assert len(found & set(range(200))) >= 170 and len(found - set(range(200))) <= 3
    assert secrets.with_other_forms({}) == {}


def test_best_tags_beat_all_others():
    rng = np.random.default_rng(4)
    for n in range(1, 6):
        emit, steps = rng.normal(size=(n, 3)), rng.normal(size=(3, 3))
        steps[secrets.OUTSIDE, secrets.INSIDE] = -np.inf

        def weight(tags):
            path = [secrets.OUTSIDE, *tags, secrets.OUTSIDE]
            return sum(emit[k, t] for k, t in enumerate(tags)) + sum(steps[a, b] for a, b in zip(path, path[1:]))

        assert secrets.best_tags(emit, steps) == max(itertools.product(range(3), repeat=n), key=weight)
