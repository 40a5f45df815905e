"""A small synthetic dataset for training the PII tagger when no labelled data is available.

All values are generated from templates. Add your own labelled rows to cover more formats.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# In a template, <d3> is three digits and <l2-8> is two to eight lowercase letters. The other classes
# are u (uppercase), x (hexadecimal), k (uppercase or digit) and m (alphanumeric).
_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "k": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
_PLACEHOLDER_PATTERN = re.compile(r"<([dluxkm])(\d+)(?:-(\d+))?>")
_NAME_TEMPLATE = "<u1><l2-9>"

# Each entry is (PII kind, context templates, value templates).
PII_TEMPLATES = (
    (
        "email",
        ["{}", "mail: {}", "({})"],
        [
            "<l3-9>@<l4-9>.com",
            "<l1-7>.<l3-9>@<l4-9>.<l2>",
            "<l3-8>.<d1-4>@<l3-7><d1>.<l4-8>.org",
            "<l3-8>_<l3-7><d2>@<l3-6>-<l3-6>.net",
            "<l3-9> at <l4-9> dot com",
            "<l3-9> [at] <l4-9> [dot] org",
            "<l3-7>.<l3-8>(at)<l4-9>.net",
            "<l3-9>[at]<l4-9>[dot]com",
        ],
    ),
    (
        "ip",
        ["{}", "host: {}"],
        [
            "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
            "<d2-3>.<d2-3>.<d2-3>.<d2-3>",
            "2001:db8:<x3><d1>:<d1><x3>::<d1><x1-3>",
        ],
    ),
    (
        "card",
        ["{}", "card: {}"],
        ["<d15-16>", "<d4> <d4> <d4> <d4>", "<d4>-<d4>-<d4>-<d4>", "<d4> <d6> <d5>"],
    ),
    (
        "phone",
        ["{}", "call {}", "Phone: {}"],
        [
            "+<d1> (<d3>) <d3>-<d4>",
            "(<d3>) <d3>-<d4>",
            "<d3>-<d3>-<d4>",
            "<d3>.<d3>.<d4>",
            "+<d10-12>",
            "+<d2> <d2-3> <d3-4> <d4>",
            "+<d1>-<d3>-<d3>-<d4>",
        ],
    ),
    (
        "phone",
        ["Tel. {}", "phone: {}", "call {}"],
        ["<d3>-<d4>", "<d10>", "<d3> <d3> <d4>", "0<d2-4> <d6-8>"],
    ),
    ("national_id", ["{}", "SSN {}", "ssn: {}"], ["<d3>-<d2>-<d4>"]),
    (
        "person",
        ["Mr. {}", "Dr. {}", "Mrs {}", "Name: {}", "my name is {}", "signed by {}"],
        [
            f"{_NAME_TEMPLATE} {_NAME_TEMPLATE}",
            f"{_NAME_TEMPLATE} <u1>. {_NAME_TEMPLATE}",
            f"{_NAME_TEMPLATE} {_NAME_TEMPLATE}-{_NAME_TEMPLATE}",
            _NAME_TEMPLATE,
        ],
    ),
    (
        "address",
        ["{}", "lives at {}"],
        [
            f"<d1-4> {_NAME_TEMPLATE} Street",
            f"<d1-4> {_NAME_TEMPLATE} {_NAME_TEMPLATE} Avenue",
        ],
    ),
    (
        "secret",
        [
            "password={}",
            "Password: {}",
            'token = "{}"',
            "API_KEY='{}'",
            '"secret": "{}"',
            "Bearer {}",
        ],
        [
            "<x16-44>",
            "<k16-44>",
            "<m6-14><d1-3>",
            "<m18-40><d1>",
            "<l4-9><d2-4>",
        ],
    ),
    ("secret", ["{}"], ["<u4><k7><d1><k8>", "<l2-4>_<m30-40><d1>"]),
)

# Hard negatives: text that looks like PII but is not.
HARD_NEGATIVE_TEMPLATES = (
    "<d1-6>",
    "<d1-2>.<d1-2>",
    "version <d1>.<d1-2>.<d1-2>",
    f"{_NAME_TEMPLATE} {_NAME_TEMPLATE}, Version <d1>.<d1>",
    "version <d1>",
    "<u2> <u2>-<u2> <d1>.<d1>",
    "<d4>-<d2>-<d2>",
    "<d2>/<d2>/<d4>",
    "<d2>.<d2>.<d4>",
    "<d2>:<d2>:<d2>",
    "<d4>-<d4>",
    "$<d1-3>,<d3>.<d2>",
    "<d1-2>%",
    "(<d4>)",
    "(c) <d4>",
    "<u2-4><d1-3>",
    "<u3>-<d1>-" + _NAME_TEMPLATE,
    "<l1-4><d1-2>",
    "commit <x40>",
    "sha256: <x64>",
    "order <d6-12>",
    "ISBN <d3>-<d1>-<d4>-<d4>-<d1>",
    "<l3-8>=<l2-8>",
    '<l3-8> = "<l3-9>"',
    "<l3-8>=<d1-4>",
    "www.<l4-9>.com",
    "https://<l4-9>.org/<l2-7>/<d1-5>",
    "<l2-8>.<l2-8>",
    "<l3-8>_<l3-8>",
    "@<l4-9>",
    f"{_NAME_TEMPLATE} {_NAME_TEMPLATE}",
    f"<u3> {_NAME_TEMPLATE} {_NAME_TEMPLATE} {_NAME_TEMPLATE}",
    f"{_NAME_TEMPLATE}.<l2-5> {_NAME_TEMPLATE}",
    f"<u4>-{_NAME_TEMPLATE}-{_NAME_TEMPLATE}: <u3>",
    f"<u1>. {_NAME_TEMPLATE}",
    "at",
    "At",
    "AT",
    "at <l2-8> at",
    "dot",
    "net",
    "the password is",
    "the name of",
    "key",
    "token",
    "call",
    "street",
    "patient",
    "security",
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate `num_examples` short texts with PII spans (kind, start, end).

    Offsets are in code points, and `end` is exclusive.
    """
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [_generate_example(rng) for _ in range(num_examples)], schema
        )
    )


def _generate_example(rng: random.Random) -> dict:
    word_templates, separators = _sample_text_style(rng)

    def generate_filler() -> str:
        return "".join(
            _fill_template(rng, rng.choice(word_templates)) + rng.choice(separators)
            for _ in range(rng.randint(-1, 6))
        )

    text, spans = generate_filler(), []
    for _ in range(rng.randint(1, 4)):
        if rng.random() < 0.5:
            text += _fill_template(rng, rng.choice(HARD_NEGATIVE_TEMPLATES))
        else:
            kind, context_templates, value_templates = rng.choice(PII_TEMPLATES)
            prefix, suffix = rng.choice(context_templates).split("{}")
            value = _fill_template(rng, rng.choice(value_templates))
            start = len(text + prefix)
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
            text += prefix + value + suffix
        text += (
            rng.choice(rng.choice([separators, separators, [", ", ". ", ".\n", "\n"]]))
            + generate_filler()
        )
    return {"text": text.rstrip(), "spans": spans}


def _sample_text_style(rng: random.Random) -> tuple[list[str], list[str]]:
    """Sample word templates and separators that mimic prose or, less often, headings, tables or noise."""
    word_templates = rng.choice(
        [["<l1-9>"] * 6 + ["<u1><l0-8>"]] * 6 + [["<u1-9>"], [_NAME_TEMPLATE]]
    )
    noise = rng.choice(
        [" ", " | ", rng.choice(string.punctuation + "–") * rng.randint(1, 3) + " "]
    )
    return word_templates, rng.choice(
        [[" "] * 12 + [", ", ". ", ".\n"]] * 3
        + [[noise] * 4 + ["," + noise, "." + noise]]
    )


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
