"""Counts tokens with a transducer compiled from a BPE vocabulary.

The tokens of a text's first ``i`` characters follow from the last token and from
the tokens of what comes before it.  A state therefore holds, for each place where
a piece that is still growing may have begun, how far that piece has come, the
token that ends there, and by how many tokens the count there differs from the
count now.  Each transition is annotated with the change of the count.  States and
transitions are compiled when a text first needs them.

No piece of the vocabulary crosses the start of a word, so the transducer is back
in its first state there, whatever came before.  This lets a long text be cut into
chunks: a chunk's state map is the count between its first and last such place,
with the characters before and after it, and neighbouring maps compose.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import WordTable, use_text_batches, whole_text

SPACE = "▁"  # stands for a space in the vocabulary
CHUNK_CHARS = 100_000
MOST_TOKENS = 4096

StateMap = tuple[str, int, str | None]  # open start, tokens between, open end; None if no word starts inside


class TokenTransducer:
    """Token counts of a sentencepiece BPE model with byte fallback."""

    MOST_STATES = 150_000

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.scores = {
            model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        self.growing = {piece[:i] for piece in self.scores for i in range(1, len(piece))}
        # Characters side by side in some piece; all others part what may be counted apart.
        self.neighbours = {piece[i:i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        if any(SPACE in pair[1:] and pair[0] != SPACE or "\n" in pair for pair in self.neighbours):
            raise ValueError("pieces of this vocabulary cross word starts")
        self.word = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.merged: dict[str, tuple[list[str], list[str]] | None] = {}
        self.parts = WordTable(self._run)
        self.words = WordTable(self._count_parts)
        self._forget_states()

    def _forget_states(self) -> None:
        """Drops what was compiled, to bound memory."""
        self.states: dict[tuple, int] = {}
        self.rows: list[tuple[tuple, dict[str, tuple[int, int]]]] = []
        self._state((("", "", 0),))

    def _state(self, places: tuple) -> int:
        if places not in self.states:
            self.states[places] = len(self.rows)
            self.rows.append((places, {}))
        return self.states[places]

    def edges(self, token: str) -> tuple[list[str], list[str]] | None:
        """First and last part of a token after each merge that changes them, or None
        if merging its characters gives something else.  Merging joins the
        best-scored neighbours, leftmost first, while any pair is a piece."""
        if token not in self.merged:
            parts = list(token)
            first, last = [parts[0]], [parts[-1]]
            while pairs := [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]:
                i = min(pairs)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    first.append(parts[0])
                if i == len(parts) - 1:
                    last.append(parts[-1])
            self.merged[token] = (first, last) if len(parts) == 1 else None
        return self.merged[token]

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether merging both tokens' characters gives them again, so that no merge
        joins the last part of one and the first of the other."""
        edges = self.edges(token)
        if edges is None or not before:
            return edges is not None
        left, right, scores = self.edges(before)[1], edges[0], self.scores
        i = j = 0
        while True:
            left_next = scores[left[i + 1]] if i + 1 < len(left) else -math.inf
            right_next = scores[right[j + 1]] if j + 1 < len(right) else -math.inf
            across = scores.get(left[i] + right[j])
            if across is not None and across > left_next and across >= right_next:
                return False
            if left_next == right_next == -math.inf:
                return True
            if left_next >= right_next:
                i += 1
            else:
                j += 1

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        places, arcs = self.rows[state]
        grown = [(text + char, before, count) for text, before, count in places]
        last, change = next(
            ((text, count + 1) for text, before, count in grown
             if text in self.scores and self._may_follow(before, text)),
            (char, 1 if char in self.scores else len(char.encode())))
        open_places = tuple((text, before, count - change) for text, before, count in grown if text in self.growing)
        arcs[char] = self._state((*open_places, ("", last, 0))), change
        return arcs[char]

    def _run(self, part: str) -> int:
        state = total = 0
        for char in part:
            arc = self.rows[state][1].get(char)
            if arc is None:
                if len(self.rows) > self.MOST_STATES:
                    places = self.rows[state][0]
                    self._forget_states()
                    state = self._state(places)
                arc = self._compile(state, char)
            state, change = arc
            total += change
        return total

    def count_word(self, word: str) -> int:
        """Tokens from a word start to the next one."""
        return self.words[word]

    def _count_parts(self, word: str) -> int:
        total = start = 0
        for end in range(1, len(word) + 1):
            if word[end - 1:end + 1] not in self.neighbours:
                total += self.parts[word[start:end]]
                start = end
        return total

    def state_map(self, chunk: str) -> StateMap:
        words = self.word.findall(chunk)
        if len(words) < 2:
            return chunk, 0, None
        return words[0], sum(map(self.count_word, words[1:-1])), words[-1]

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two neighbouring chunks together; associative."""
        if left[2] is None:
            joint = self.state_map(left[0] + right[0])
            head, count, tail = joint
            if right[2] is None:
                return joint
            return (head + (tail or ""), right[1], right[2]) if tail is None else (head, count + self.count_word(tail) + right[1], right[2])
        head, count, tail = self.state_map(left[2] + right[0])
        if tail is not None:
            count += self.count_word(head)
            head = tail
        if right[2] is None:
            return left[0], left[1] + count, head
        return left[0], left[1] + count + self.count_word(head) + right[1], right[2]

    def scan(self, maps: list[StateMap]) -> StateMap:
        """The map of a whole text: neighbours compose in pairs, then the pairs, and so on."""
        while len(maps) > 1:
            maps = [functools.reduce(self.compose, maps[i:i + 2]) for i in range(0, len(maps), 2)]
        return maps[0]

    def finish(self, state_map: StateMap) -> int:
        """Tokens of a whole text from its map."""
        start, count, end = state_map
        return (self.count_word(start) if start else 0) + count + (self.count_word(end) if end else 0)


@functools.lru_cache(maxsize=2)
def _transducer(model_path: str) -> TokenTransducer:
    return TokenTransducer(model_path)


MAP = "struct<start:string,tokens:long,end:string>"


def count_tokens(docs: DataFrame, model_path: str, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit), one row per row of ``docs``.

    Reads ``doc_id`` and ``text``.  Texts are counted in chunks, whatever their
    length, and a text's chunks are composed in order.  Null and empty texts
    have no tokens.  ``over_limit`` marks more than ``most_tokens``.
    """
    use_text_batches(docs.sparkSession)

    @F.pandas_udf(MAP)
    def state_maps(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        transducer = _transducer(model_path)
        for numbers, chunks in batches:
            maps = [transducer.state_map((SPACE if chunk and not number else "") + chunk.replace(" ", SPACE))
                    for number, chunk in zip(numbers, chunks)]
            yield pd.DataFrame(maps, columns=["start", "tokens", "end"])

    @F.pandas_udf("long")
    def composed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(model_path)
        for texts in batches:
            yield pd.Series([
                transducer.finish(transducer.scan([(m["start"], m["tokens"], m["end"]) for m in maps]))
                for maps in texts], dtype="int64")

    last_chunk = F.greatest(F.floor((F.length("text") - 1) / CHUNK_CHARS), F.lit(0)).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last_chunk),
                         lambda i: F.substring("text", i * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)))
    mapped = (docs.select("doc_id", whole_text("text").alias("text"))
              .withColumn("row", F.monotonically_increasing_id())
              .select("row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                      F.posexplode(chunks).alias("number", "chunk"))
              .withColumn("map", state_maps("number", "chunk")))
    texts = mapped.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes"),
        F.array_sort(F.collect_list(F.struct("number", "map"))).getField("map").alias("maps"))
    return (texts.select("doc_id", "n_bytes", composed("maps").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > most_tokens))
