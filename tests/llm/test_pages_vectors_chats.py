"""Page text, shards, vectors and tool calls on small made-up rows."""

import json
import time

import numpy as np

from gavel.llm.hashing_index import nearest_vectors
from gavel.llm.main_text import extract_main_text, main_text
from gavel.llm.resharding import min_cost_transfers, reshard, write_affected_shards
from gavel.llm.tool_calls import canonical_json, link_tool_calls, schema_error

PROSE = "The river rose in the night and took the old bridge with it."
PAGES = {
    f"<body><nav><a>Home</a></nav><article><h1>Flood</h1><p><b>{PROSE}<br>Short.</p></article><footer>(c)</footer></body>": f"Flood {PROSE} Short.",
    f"<div class=menu><a>x</a></div><div><p>{PROSE}<p>A &amp; B\n c</div><div id=comments><p>{PROSE}</div>": f"{PROSE} A & B c",
    f"<main><header><h1>T</h1></header><p>{PROSE}</p><form>Name</form><aside>{PROSE}</aside></main><script>{PROSE}</script>": f"T {PROSE}",
    "<![odd[ x ]><p>": "", None: "", "": "", "plain": "plain",
}


def test_main_text(spark):
    pages = spark.createDataFrame([(i, "u", html, 1) for i, html in enumerate(PAGES)], "page_id long, url string, html string, text int")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert found == {i: (text, len(text)) for i, text in enumerate(PAGES.values())}


def test_short_parts_of_a_plain_box_stay():
    long = [f"<p>{PROSE * 5}</p>"] * 10
    parts = "<ul><li>One</li></ul><table><tr><td>Two</table><blockquote>Three</blockquote><div><h2>Four</h2></div>"
    html = f"<div><a>Home</a></div><div>{''.join(long)}{parts}{''.join(long)}</div><div><a>Legal</a></div>"
    prose = " ".join([PROSE * 5] * 10)
    assert main_text(html) == f"{prose} One Two Three Four {prose}"


def test_names_and_forms_around_the_article_do_not_hide_it():
    article = f"<p>{PROSE * 4} <b>All</b> of it.</p><p>Short.</p>"
    text = f"{PROSE * 4} All of it. Short."
    aside = f"<div class='site-footer'>{PROSE}</div><ol class='comment-list'><li>{PROSE * 9}</li></ol>"
    for page in (
        "<div class='content has-sidebar'>{}</div>", "<article class='post comments-open'>{}</article>", "<form>{}</form>",
        "<div class='modal'><form id=page>{}</form></div>", "<div class=widget><div>{}</div></div>",
    ):
        assert main_text(page.format(article + aside)) == text, page
        assert main_text(page.format(article) + aside) == text, page
    assert main_text(f"<div>{article}</div><form>Name <b>Mail</b></form>{aside}") == text


def test_named_parts_are_left_out_in_any_spelling():
    article = f"<p>{PROSE * 3}</p>"
    for name in ("reader-comments", "article-comments", "commentList", "right-sidebar", "entry-footer", "global-nav", "ad-unit", "cookie-policy", "siteFooter"):
        assert main_text(f"<article>{article}<div class='{name}'><p>{PROSE * 2}</p></div></article>") == PROSE * 3, name
    for name in ("has-sidebar", "comments-open", "no-comments", "loading", "showNav"):
        assert main_text(f"<article>{article}<div class='{name}'><p>{PROSE * 2}</p></div></article>") == f"{PROSE * 3} {PROSE * 2}", name


def test_page_time_grows_with_its_length():
    pages = [lambda n: "<b>" * n + "</i>" * n, lambda n: "<i><div>" + "<b>" * n + "</i>" * n, lambda n: f"<div>{PROSE}" * n, lambda n: f"<div>{PROSE}</div>" * n]
    for page in pages:
        took = []
        for n in (4_000, 32_000):
            began = time.process_time()
            main_text(page(n))
            took.append(time.process_time() - began)
        assert took[1] < 24 * took[0] + 0.2  # eight times as long; squared growth would take 64 times


def test_transfers_move_the_fewest_bytes():
    sizes, capacities = [10, 20, 5], [8, 8, 8, 11]
    moves = min_cost_transfers(sizes, capacities)
    assert [sum(v for (i, _), v in moves.items() if i == k) for k in range(3)] == sizes
    assert [sum(v for (_, j), v in moves.items() if j == k) for k in range(4)] == capacities
    assert sum(v for (i, j), v in moves.items() if i != j) == 35 - sum(map(min, sizes, capacities))


def test_shards_are_even_and_slots_gapless(spark, odd_documents, no_documents):
    rows = reshard(spark.range(3000).selectExpr("id doc_id", "repeat('x', cast(id % 97 as int)) text", "1 block"), 7).collect()
    load = [sum(r["size"] for r in rows if r.shard == j) for j in range(7)]
    assert len(rows) == 3000 and max(load) < 1.02 * min(load)
    for j in range(7):
        slots = sorted(r.slot for r in rows if r.shard == j)
        assert slots == list(range(len(slots)))
    assert reshard(odd_documents.union(odd_documents), 3).count() == 2 * odd_documents.count()
    assert reshard(no_documents).count() == 0


def test_columns_named_like_shards_do_no_harm(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", [None, "x", "3"][i % 3], "own", 5) for i in range(90)], "doc_id long, text string, shard string, slot string, old_shard int")
    want = sorted(map(tuple, reshard(docs.select("doc_id", "text"), 3).collect()))
    assert sorted(map(tuple, write_affected_shards(docs, f"{tmp_path}/a", 3).collect())) == want
    assert {r.document_slot for r in spark.read.parquet(f"{tmp_path}/a").collect()} == {"own"}
    assert reshard(docs, 3, present="shard").where("old_shard = 3").count() >= 30


def test_affected_shards_are_written_whole(spark, odd_documents, tmp_path):
    docs = odd_documents.union(odd_documents)
    found = write_affected_shards(docs, f"{tmp_path}/new", 3, 2)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, reshard(docs, 3, 2).collect()))
    files = spark.read.parquet(f"{tmp_path}/new")
    assert files.select(docs.columns).exceptAll(docs).isEmpty()
    places = reshard(docs, 3, 2).join(files.select("shard").distinct(), "shard").select("doc_id", "shard", "slot")
    assert sorted(map(tuple, files.select("doc_id", "shard", "slot").collect())) == sorted(map(tuple, places.collect()))
    # Only shards 0 and 1 exchange a document; shard 2 keeps its files.
    uneven = spark.createDataFrame([(i, "x" * 92, s) for i, s in enumerate([0] * 30 + [1] * 10 + [2] * 20)], "doc_id long, text string, shard int")
    assert write_affected_shards(uneven, f"{tmp_path}/some", 3, present="shard").count() == 60
    assert {r.shard for r in spark.read.parquet(f"{tmp_path}/some").select("shard").distinct().collect()} == {0, 1}


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)).astype("float32")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:140] = x[100]  # ties
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15), (9005, [])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=10, block_rows=700).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert sorted(found) == list(range(0, 3000, 20)) and all(sorted(v) == list(range(1, 11)) for v in found.values())
    hits = 0
    for query, near in found.items():
        score = (x.astype(float) * x[query].astype(float)).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:10].tolist()) & set(near.values()))
    assert hits >= 0.9 * 10 * len(found)
    assert [found[100][k] for k in range(1, 11)] == list(range(101, 111))
    assert nearest_vectors(rows.where("false"), rows, k=10).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    tools = spark.createDataFrame([("add", json.dumps({"type": "object", "properties": {"a": {"type": "number"}}, "required": ["a"]}))], "name string, schema string")
    events = spark.createDataFrame([
        (1, 0, "user", "hi", None, None), (1, 1, "call", '{"a": "$y"}', "x", "add"), (1, 2, "result", "3", "x", None),
        (1, 3, "call", '{"a": 2.0}', "y", "add"), (1, 2, "result", "2", "y", None), (1, 4, "call", '{"a": 9}', "y", "add"),
        (1, 5, "call", "{", "bad", "add"), (1, 5, "call", "{}", "gone", "add"), (1, 5, "call", '{"a": 1}', "late", "add"),
        (1, 6, "result", "?", "nobody", None), (1, 7, "call", '{"a": "$q"}', "p", "add"), (1, 7, "call", '{"a": "$p"}', "q", "add"),
        (1, 8, "call", "{}", "t", "none"), (None, None, None, None, None, None), (None, 1, "call", "{}", "z", "add"),
        (2, 1, "call", '{"a": "$5"}', "price", "add"), (2, 1, "call", '{"a": "\\ud800"}', "half", "add"), (2, 1, "call", "[" * 100_000, "deep", "add"),
        (2, 1, "call", '{"a": NaN}', "nan", "add"), (2, 1, "call", '{"a": 1e999}', "huge", "add"),
    ], "conv_id long, turn int, role string, text string, call_id string, name string")
    rows = link_tool_calls(events, tools).collect()
    assert len(rows) == 20
    chat = sorted((r for r in rows if r.conv_id == 1), key=lambda r: (r.at, r.step, r.turn))
    place = {(r.role, r.call_id): k for k, r in enumerate(chat) if r.status == "ok"}
    assert place["call", "y"] < place["result", "y"] < place["call", "x"] < place["result", "x"]
    status = {(r.call_id, r.turn): r.status for r in rows if r.role in ("call", "result")}
    assert status["price", 1] == "arguments.a is not of type number" and status["z", 1] == "no chat"
    assert {status[k, 1] for k in ("half", "deep", "nan", "huge")} == {"invalid JSON"}
    assert status["y", 4] == "repeated id" and status["bad", 5] == "invalid JSON" and status["gone", 5] == "arguments.a is missing"
    assert status["late", 5] == "no result" and status["nobody", 6] == "no call" and status["t", 8] == "unknown tool"
    assert status["p", 7] == status["q", 7] == "cycle"
    assert next(r.json for r in rows if r.call_id == "y" and r.turn == 3) == '{"arguments":{"a":2},"id":"y","name":"add","role":"call"}'
    assert link_tool_calls(events.where("false"), tools).count() == 0


def test_schemas_and_canonical_json():
    schema = {"type": "object", "properties": {"n": {"type": "integer", "minimum": 1}, "s": {"enum": ["a"]}}, "additionalProperties": False}
    assert schema_error({"n": 1, "s": "a"}, schema) is None
    assert schema_error({"n": 0}, schema) and schema_error({"n": True}, schema) and schema_error({"s": "b"}, schema) and schema_error({"z": 1}, schema)
    assert schema_error(None, {"type": ["string", "null"]}) is None and schema_error(1, {"type": ["string", "null"]}) == "arguments is not of type string or null"
    assert canonical_json({"b": 1.0, "a": ["é", None]}) == '{"a":["é",null],"b":1}'
