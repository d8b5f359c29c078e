"""Tests for secret detection and masking. All passwords, keys and tokens in this file are fake."""

import random
import re
import time

import pytest

from brickbeta.llm import queries
from brickbeta.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.support import documents, sha256, stored
from tests.support import assert_rows_equal

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FAKE_SECRET = "n0t!Real#Zq"


def expected_base_row(doc_id, text):
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    counts = [sum(rule_index == i for _, rule_index, _ in findings) for i in range(3)]
    return doc_id, *counts, sha256(",".join(span for *_, span in sorted(findings)))


def literals(text):
    return [
        text[finding.start : finding.end]
        for finding in find_secrets(text, 0.5)
        if finding.kind == "literal"
    ]


def test_base_findings_match_regex_reference(spark, sample_tables, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "API_key=", "ſecret=", "to\N{KELVIN SIGN}en="]
    fragments += ['"', " ", "=", ":", "AKIA", "MADEUP7", "0123abcd", "f", "😀"]
    texts = [None, "", *("".join(rng.choices(fragments, k=80)) for _ in range(300))]
    rows = [
        *enumerate(texts, -1000),
        *stored(sample_tables, "documents", "doc_id", "text"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_spans(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:5] for row in result], [expected_base_row(*row) for row in rows]
    )
    for row in result:
        assert (
            sha256(
                ",".join(span for span in row.spans.split(",") if "literal" not in span)
            )
            == row.base_sha256
        )


@pytest.mark.parametrize(
    "form",
    [
        'dbPassword = "{}"',
        "{{'client_secret': '{}', 'user': 'somebody7!X'}}",
        "db:\n  pwd: {}\n",
        "export SIGNING_KEY={}",
        "passphrase := `{}`",
        "$config['auth_token'] => '{}';",
        'private_key: str = r"""{}"""',
        '#define WIFI_PASS "{}"',
        "<password>{}</password>",
        '<add key="ApiKey" value="{}"/>',
        "run --db-password={} --verbose",
        'url = "Server=db;Pwd={};"',
        'It\'s here. Note: secret = "{}" and (more',
        "Note: secret: {}",
        'static const char password[32] = "{}";',
        "define( 'DB_PASSWORD', '{}' );",
        'value = os.getenv("API_TOKEN", "{}")',
        'settings.setProperty("db.password",\n    "{}");',
        "FROM base\nENV DB_PASSWORD {}",
        'password = \\\n    "{}"',
        'secret = (\n    "{}"\n)',
        "db:\r\n  password: >-\r\n    {}\r\n  user: somebody7!X",
        'settings: |\n  url: "Server=db;Pwd={};"',
    ],
)
def test_detects_assignments_across_syntaxes(form):
    assert literals(form.format(FAKE_SECRET)) == [FAKE_SECRET]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'a = "{FAKE_SECRET}"\nb = a\npassword = b', [FAKE_SECRET]),
        (
            'x = "q7!"; y = "Zk#"; unused = "Wm4$"; secret = x + y + "9p"',
            ["q7!", "Zk#", "9p"],
        ),
        (f'PART={FAKE_SECRET}\nPASSWORD="${{PART}}"', [FAKE_SECRET]),
        ('x = "q7!"\nx += "Zk#"\nsecret = x', ["q7!", "Zk#"]),
        (
            'x = "9p"\nsecret = (\n    "q7!"\n    r"Zk#"\n    + x\n)\n"Wm4$"',
            ["9p", "q7!", "Zk#"],
        ),
        (f'define("PART", "{FAKE_SECRET}");\n$password = PART;', [FAKE_SECRET]),
        (
            'select("password", "username"); form.get("password", None); secret = (a1 * 60)',
            [],
        ),
        (f'a = "{FAKE_SECRET}"\na = read()\npassword = a', []),
        (f'password = a\na = "{FAKE_SECRET}"', []),
        (
            f'password_hint = "{FAKE_SECRET}"; compass = "{FAKE_SECRET}"; if secret == "{FAKE_SECRET}"',
            [],
        ),
        (
            'password = "<your password 1>"; secret = "xxxxxxxx"; pwd = getpass2(); token: required',
            [],
        ),
    ],
)
def test_propagates_constants_to_sensitive_variables(text, expected):
    assert literals(text) == expected


def test_detects_key_in_yaml_block_as_single_literal():
    key = "-----BEGIN MADE UP KEY-----\n    bm90IGEgcmVhbCBrZXk+\n    YXQgYWxsIQ==\n    -----END MADE UP KEY-----"
    assert literals(
        f"tls:\n  private_key: |\n    {key}\n  note: |\n    {FAKE_SECRET}\n"
    ) == [key]


ADVERSARIAL_FRAGMENTS = [
    "a=",
    "a:",
    "a: ",
    'a="',
    '"+b="',
    "a = a + a\n",
    "-",
    "<a>",
    'a="\\',
    "a=b(",
]
ADVERSARIAL_FRAGMENTS += ["a += a\n", 'a=("', "a: |\n ", 'get("a",', "ENV ", "a[1"]


@pytest.mark.parametrize("unit", ADVERSARIAL_FRAGMENTS)
def test_scans_adversarial_input_in_linear_time(unit):
    def measure_cpu_seconds(n_repeats):
        start_time = time.process_time()
        find_secrets(unit * n_repeats, 0.5)
        return time.process_time() - start_time

    assert measure_cpu_seconds(20_000) < 40 * measure_cpu_seconds(2_000) + 0.1


def test_masking_replaces_only_secret_values(spark):
    texts = [f'😀 token = "{"0f" * 10}" and pwd="{FAKE_SECRET}".', "clean", None]
    assert_rows_equal(
        mask_secrets(documents(spark, texts)).select("doc_id", "text", "n_chars"),
        [
            (0, '😀 token = "<SECRET>" and pwd="<SECRET>".', 40),
            (1, "clean", None),
            (2, None, None),
        ],
    )
