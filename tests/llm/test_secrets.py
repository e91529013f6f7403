"""All keys and passwords in these texts are made up for the test."""

from daily_rollup.llm.secrets import LEDGER, RULES, redact_secrets, scan_history
from daily_rollup.workspace import fresh_dir
from tests.llm.builders import documents

KEY = "AKIA" + "Q7" * 10
HEX = "0123456789abcdef" * 2


def _spans(found):
    return {r["row"]["doc_id"]: [(f["kind"], f["start"], f["end"]) for f in r["findings"]] for r in found.collect()}


def test_spans_are_in_code_points_and_short_secrets_are_dropped(spark):
    rows = [
        (1, f"éé Password = 'hunter22' {KEY}"), (2, f"token:{HEX}"), (3, "secret: token = abcdefgh"), (4, "AKIA" + "1" * 15),
        (5, None), (6, ""), (7, f"token:{HEX}"), (2, f"token:{HEX}"),
    ]
    found = scan_history(documents(spark, rows), fresh_dir(spark, "ledger"))
    assert found.count() == len(rows)
    spans = _spans(found)
    assert spans[1] == [("assign", 3, 23), ("access", 25, 49)]
    assert spans[2] == spans[7] == [("assign", 0, 38), ("hex", 6, 38)]
    assert spans[3] == spans[4] == spans[5] == spans[6] == []


def test_only_unseen_texts_and_rules_are_scanned(spark):
    ledger = fresh_dir(spark, "ledger")

    def scanned():
        return sorted((len(r["rules"]), len(r["findings"])) for r in spark.read.schema(LEDGER).parquet(ledger).collect())

    first = documents(spark, [(1, f"hex {HEX}"), (2, f"hex {HEX}"), (3, "plain")])
    scan_history(first, ledger)
    assert scanned() == [(5, 0), (5, 1)]
    grown = first.union(documents(spark, [(4, "new text")]))
    scan_history(grown, ledger)
    assert scanned() == [(5, 0), (5, 0), (5, 1)]
    newer = tuple(r._replace(version=2, least=40) if r.kind == "hex" else r for r in RULES)
    assert _spans(scan_history(grown, ledger, newer))[1] == []
    assert scanned() == [(1, 0), (1, 0), (1, 0), (5, 0), (5, 0), (5, 1)]


def test_redaction_masks_overlapping_spans_once(spark):
    docs = documents(spark, [(1, f"a token={HEX} b {KEY}"), (2, "clean"), (3, None)], "n_chars long, blob string")
    masked = redact_secrets(docs, fresh_dir(spark, "ledger"))
    assert masked.columns == docs.columns
    rows = {r["doc_id"]: r for r in masked.collect()}
    assert rows[1]["text"] == "a [secret] b [secret]" and rows[1]["n_chars"] == 21
    assert rows[2]["text"] == "clean" and rows[3]["text"] is None


def test_private_keys_are_masked_whole(spark):
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\n".join(["MIIEmadeUp+/" * 5] * 3 + ["c2hvcnQ="])
    rows = [
        (1, f"a {begin}\n{body}\n{end} b"),
        (2, f"a {begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{body}\n{end}\nb {begin}\n{body}\n{end}"),
        (3, f"a {begin}\n{body}\nno last line"),
        (4, f"a {begin}\\n{body}\\n{end}\\n b".replace("\n", "\\n")),
        (5, f"a {begin} {body} b".replace("\n", " ")),
        (6, f"a {begin}\n{body[:100]}"),
    ]
    masked = redact_secrets(documents(spark, rows), fresh_dir(spark, "ledger"))
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {
        1: "a [secret] b", 2: "a [secret]\nb [secret]", 3: "a [secret]\nno last line", 4: "a [secret]\\n b", 5: "a [secret] b", 6: "a [secret]",
    }
