"""Bootstrap labelled findings for a corpus that has no manual labels.

Rules label the findings in the corpus that they can classify with confidence. This only covers formats the rules
already detect, so synthetic keys in other formats and hard negatives are also generated and embedded in corpus text.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtally.llm.char_network import Finding
from curbtally.llm.secret_rules import (
    find_candidate_spans,
    find_rule_spans,
    prefilter_texts,
)
from curbtally.llm.tables import readable
from curbtally.llm.tasks import map_partitions

SCHEMA = "before string, candidate string, after string, label bigint"

# Alphabets and public prefixes of common credentials, and cues that often precede them.
_BASE_62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_ALPHABETS = (
    _HEX,
    _HEX.upper(),
    string.ascii_uppercase + "234567",
    _BASE_62,
    _BASE_62 + "+/",
    _BASE_62 + "-_",
)
_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "sk-",
    "sk_live_",
    "AIza",
    "ASIA",
    "hf_",
    "npm_",
    "eyJ",
    "SG.",
)
_SECRET_CUES = (
    "Bearer ",
    "key: ",
    "key=",
    "auth: ",
    "pwd=",
    'credential = "',
    "login with ",
    "--access-key ",
)
_PASSWORD_CUES = (
    "password = ",
    "Password: ",
    "passwd=",
    "pwd=",
    "PWD: ",
    'secret = "',
    "PASS=",
    "token: ",
    "Bearer ",
)
# Cues that precede identifiers and non-secret random strings.
_BENIGN_CUES = (
    "name: ",
    "file=",
    "see ",
    'class = "',
    "version ",
    "import ",
    "https:",
    "(",
)
_CHECKSUM_CUES = ("commit ", "revision ", "checksum: ", "md5 ", "build ")
_PLAIN_WORDS = (
    "get set user data file config request handler value report index update server client image max size query job "
    "view block type proxy entry buffer cache text window layout json zone factory limit array policy queue mock flag"
).split()

_NUMBER = re.compile("[0-9+/.-]+")
_WORD = re.compile("[A-Z]?[a-z]{1,19}|[A-Z]{1,20}")
_CUE_PATTERN = re.compile("[:=]|bearer", re.IGNORECASE)
_PROSE_SAMPLES, _PROSE_SAMPLE_LENGTH = 300, 200


def bootstrap_findings(documents: DataFrame, made_up: int = 6000) -> DataFrame:
    """Return rule-labelled findings from ``text`` plus ``made_up`` synthetic ones, flagged in column ``made_up``."""
    texts = documents.select(readable().alias("text"))
    excerpt = F.substring(
        "text", (F.length("text") / 2).cast("int"), _PROSE_SAMPLE_LENGTH
    ).alias("middle")
    sampled = texts.filter(
        F.pmod(F.xxhash64("text"), F.lit(texts.count() + 1)) < _PROSE_SAMPLES
    )
    excerpt_rows = (
        sampled.select(excerpt)
        .distinct()
        .orderBy(F.xxhash64("middle"))
        .limit(_PROSE_SAMPLES)
        .collect()
    )
    words = [
        word
        for row in excerpt_rows
        for word in row.middle.split()
        if word.strip(",.").isalpha()
    ]
    rng = random.Random(0)
    rows = [
        (*_generate_finding(rng, words or _PLAIN_WORDS, bool(i % 2)), i % 2)
        for i in range(made_up)
    ]
    synthetic = documents.sparkSession.createDataFrame(
        pa.Table.from_batches([_to_record_batch(rows)])
    )
    rule_labelled = map_partitions(texts, _label_by_rule, SCHEMA)
    return rule_labelled.withColumn("made_up", F.lit(False)).union(
        synthetic.withColumn("made_up", F.lit(True))
    )


def _label_by_rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label rule matches as 1, and numbers, email domains and words without a cue as 0. Skip other candidates."""
    for batch in batches:
        rows = []
        for _, text in prefilter_texts(batch["text"]):
            rule_spans = find_rule_spans(text)
            rows += [(*span.finding(text), 1) for span in rule_spans]
            for finding in (
                span.finding(text) for span in find_candidate_spans(text, rule_spans)
            ):
                is_word = _WORD.fullmatch(
                    finding.candidate
                ) and not _CUE_PATTERN.search(finding.before)
                if (
                    is_word
                    or _NUMBER.fullmatch(finding.candidate)
                    or finding.before.endswith("@")
                ):
                    rows.append((*finding, 0))
        yield _to_record_batch(rows)


def _to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    fields = [*((name, pa.string()) for name in Finding._fields), ("label", pa.int64())]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _generate_finding(
    rng: random.Random, words: Sequence[str], is_secret: bool
) -> Finding:
    if is_secret and rng.random() < 0.25:
        cue = rng.choice(_PASSWORD_CUES)
        candidate = _generate_password(rng, words)
    elif is_secret:
        cue = rng.choice(["", rng.choice(_SECRET_CUES)])
        candidate = _generate_key(rng)
    elif rng.random() < 0.2:
        cue = ""
        candidate = _generate_long_word(rng, words)
    elif rng.random() < 0.15:
        cue = rng.choice(_PASSWORD_CUES)
        candidate = rng.choice(rng.choice([words, _PLAIN_WORDS])).strip(",.")
    elif rng.random() < 0.08:
        user, host, domain = rng.choices(_PLAIN_WORDS, k=3)
        cue = f"{user}{rng.randrange(100)}@"
        candidate = f"{host}{rng.randrange(10)}.{domain}.com"
    elif rng.random() < 0.1:
        cue = rng.choice(_CHECKSUM_CUES)
        candidate = "".join(rng.choices(_HEX, k=rng.randint(12, 23)))
    else:
        cue = rng.choice(["", rng.choice(_BENIGN_CUES)])
        candidate = _generate_hard_negative(rng, words)
    before = _generate_context(rng, words)
    after = _generate_context(rng, words)
    terminator = '"' if cue.endswith('"') else rng.choice(["", "", ".", ","])
    return Finding(f"{before} {cue}", candidate, f"{terminator} {after}")


def _generate_context(rng: random.Random, words: Sequence[str]) -> str:
    """Generate possibly empty context text, sometimes with a distractor candidate that must not affect the label."""
    tokens = rng.choices(words, k=rng.choice([0, 2, 6, 6]))
    if rng.random() < 0.4:
        tokens.insert(
            rng.randint(0, len(tokens)),
            (
                _generate_key(rng)
                if rng.random() < 0.3
                else _generate_hard_negative(rng, words)
            ),
        )
    return " ".join(tokens)


def _generate_key(rng: random.Random) -> str:
    alphabet = rng.choice([*_ALPHABETS, string.ascii_lowercase, string.ascii_uppercase])
    num_segments = rng.choice([1, 1, 1, 1, 3])
    body = ".".join(
        "".join(rng.choices(alphabet, k=rng.randint(16, 44)))
        for _ in range(num_segments)
    )
    return (
        rng.choice(["", rng.choice(_PREFIXES)])
        + body
        + ("=" * rng.randint(0, 2) if "+" in alphabet else "")
    )


def _generate_password(rng: random.Random, words: Sequence[str]) -> str:
    word = "".join(
        rng.choices(rng.choice([words, _PLAIN_WORDS]), k=rng.randint(1, 2))
    ).strip(",.")
    number, symbol = str(rng.randrange(10 ** rng.randint(1, 4))), rng.choice("!@#$%&*?")
    return rng.choice(
        [
            word + number,
            word.title().translate(str.maketrans("aoe", "@03")) + symbol + number,
            "".join(rng.choices(_BASE_62 + "!@#$%&*?", k=rng.randint(6, 16))),
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(16, 32))),
        ]
    )


def _generate_long_word(rng: random.Random, words: Sequence[str]) -> str:
    """Generate a word, compound or run of one repeated letter that is long enough to be a candidate."""
    if rng.random() < 0.1:
        word = rng.choice(string.ascii_lowercase) * rng.randint(12, 90)
    else:
        word = max(rng.choices(words, k=30), key=len).strip(",.")
        separator = rng.choice(["", "", "", *"-_/."])
        while len(word) < 12 or rng.random() < 0.2:
            word += (
                separator
                + rng.choice(rng.choice([words, words, _PLAIN_WORDS]))
                .strip(",.")
                .lower()
            )
    return rng.choice([word, word, word.title(), word.upper()])


def _generate_hard_negative(rng: random.Random, words: Sequence[str]) -> str:
    sampled_words = rng.choices(rng.choice([words, _PLAIN_WORDS]), k=rng.randint(3, 5))
    names = [
        re.sub("[^a-z]", "", word.lower()) or rng.choice(_PLAIN_WORDS)
        for word in sampled_words
    ]
    numbers = [str(rng.randrange(10 ** rng.randint(1, 4))) for _ in range(4)]
    return rng.choice(
        [
            names[0]
            + "".join(map(str.title, names[1:]))
            + rng.choice(["", numbers[0]]),
            "".join(map(str.title, names)),
            "".join(names) + numbers[0],
            rng.choice("_-").join([*names, numbers[0]]),
            "_".join([*names, numbers[0]]).upper(),
            f"/{'/'.join(names)}{numbers[0]}.{rng.choice(['html', 'py', 'png', 'tar.gz'])}",
            f"//{names[0]}{numbers[0]}.{names[1]}.{rng.choice(['com', 'org', 'net'])}/{names[2]}/{numbers[1]}",
            f"{names[0].title()}-{names[1].title()}-{numbers[0]}.{numbers[1]}",
            rng.choice(".-/").join(numbers * rng.randint(1, 2)),
            "".join(rng.choices(string.digits, k=rng.randint(12, 23))),
            f"20{rng.randint(10, 29)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randrange(24):02}",
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        ]
    )
