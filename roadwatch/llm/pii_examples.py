"""Generation of labelled PII training examples from an unlabelled corpus.

Corpus passages are labelled with the standard regexes. Synthetic values are then inserted in
formats that the regexes miss, along with hard negatives: numbers and phrases that resemble PII.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.frames import Columns, bounded_sample, map_batches, text_bytes
from roadwatch.llm.pii_patterns import Span, luhn_remainder, pattern_spans
from roadwatch.llm.words import decode_texts

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

MAX_SOURCE_DOCS = 2000
PASSAGES_PER_DOC = 8
PASSAGE_CHARS = 60

# Template placeholders: # is a digit, ^ a hex digit, ~ an uppercase letter or digit, ` any letter
# or digit, and W a word from the text. A pipe separates the value from its surrounding context.
PII_TEMPLATES = {
    "email": (
        "|W.W@W.com",
        "|W##@W.W.org",
        "|W [at] W [dot] com",
        "|W.W[at]W[dot]org",
        "|W(at)W(dot)net",
        "|W (at) W.de",
        "|W.W @ W.com",
    ),
    "ip": (
        "|1##.##.1#.##",
        "|1##[.]##[.]#[.]1##",
        "|2001:^^^:^^^^:^^^^:^^^^:^^^:^^^^:^^^^",
        "|fe80::^^^^:^^^^:^^^:^^^^",
    ),
    "card": ("|4###############", "|5### #### #### ####", "|4###.####.####.####"),
    "phone": (
        "|+# (###) ###-####",
        "|+## ### #######",
        "|(###) ###-####",
        "|###-###-####",
        "|###.###.####",
        "Tel. |0### #######",
        "phone: |### ### ####",
        "|0# ## ## ## ##",
    ),
    "secret": (
        "password=|" + "^" * 16,
        "password: |``#```#```",
        'token = "|' + "^" * 32 + '|"',
        "api_key=|#" + "`" * 23,
        "|AKIA" + "~" * 16,
        "|ghp_#" + "`" * 29,
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "19##",
    "20##-0#-1#",
    "##.0#.20##",
    "1#/##/20##",
    "#.#",
    "version #.#.#",
    "##:##",
    "$#,###.##",
    "#,###,###",
    "##%",
    "(19##)",
    "pp. ###-###",
    "#####",
    "@W",
    "W=W",
    'W = "W"',
    "W: W",
    "(W)",
    "[#]",
    "www.W.com",
)
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": "0123456789abcdef",
    "~": string.ascii_uppercase + string.digits,
    "`": string.ascii_letters + string.digits,
}


def bootstrap_examples(docs: DataFrame, max_docs: int = MAX_SOURCE_DOCS) -> DataFrame:
    """Generate short examples with `text` and `spans` from at most `max_docs` documents."""
    sampled_ids = bounded_sample(docs.select("doc_id"), max_docs)
    sampled_docs = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    texts = sampled_docs.groupBy("doc_id").agg(F.min(text_bytes()).alias("text"))
    return map_batches(
        texts, _generate_example_batches, f"text string, spans {SPANS_SCHEMA}"
    )


def _generate_example_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        examples = [
            example
            for text in decode_texts(batch["text"])
            for example in generate_examples(text)
        ]
        yield {
            "text": [text for text, _ in examples],
            "spans": [spans for _, spans in examples],
        }


def generate_examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Yield passages and their spans, most with a synthetic value or hard negative inserted."""
    rng, words = Random(text), text.split()
    ascii_words = [
        word.lower() for word in words if word.isalpha() and word.isascii()
    ] or ["name"]
    for _ in range(PASSAGES_PER_DOC if words else 0):
        position = rng.randrange(len(words))
        left_context = " ".join([*words[max(position - 20, 0) : position], ""])[
            -PASSAGE_CHARS:
        ]
        right_context = " ".join(["", *words[position : position + 20]])[:PASSAGE_CHARS]
        # Skip contexts with digits or "@", which may be unlabelled PII that the regexes miss.
        if re.search("[0-9@]", left_context + right_context):
            continue
        right_context = rng.choice(["", "", "", ",", ".", ".\n"]) + right_context * (
            rng.random() < 0.9
        )
        kind = rng.choice([*PII_TEMPLATES, "phone", "secret", None, None, None, ""])
        if kind:
            prefix, value, *suffix = _fill_template(
                rng.choice(PII_TEMPLATES[kind]), ascii_words, rng
            ).split("|")
            if kind == "card":
                value = value[:-1] + str(
                    -luhn_remainder(re.sub(r"\D", "", value[:-1]) + "0") % 10
                )
            span = Span(
                kind, len(left_context + prefix), len(left_context + prefix + value)
            )
            yield "".join([left_context, prefix, value, *suffix, right_context]), [span]
        elif kind is None:
            yield left_context + _fill_template(
                rng.choice(HARD_NEGATIVE_TEMPLATES), ascii_words, rng
            ) + right_context, []
        else:
            yield left_context.rstrip() + right_context, []
    for _, start, end in pattern_spans(text)[:PASSAGES_PER_DOC]:
        passage = text[max(start - PASSAGE_CHARS, 0) : end + PASSAGE_CHARS]
        yield passage, pattern_spans(passage)


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    return "".join(
        rng.choice(words if c == "W" else PLACEHOLDER_ALPHABETS.get(c, c))
        for c in template
    )
