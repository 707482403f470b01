import re

from hypothesis import given, settings
from hypothesis import strategies as st

from txnscope.llm.pii import BASE_KINDS, find_spans, mask, mask_personal_data, passes_luhn, personal_data

# All addresses and numbers below are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The base kinds straight from their patterns."""
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                yield kind, m.start(), m.end()


PARTS = st.sampled_from(["a@b.c", "@", ".", "x", "1", "255", "256", "0", " ", "-", "+", "(", ")", "é", "\n",
                         "4111111111111111", "4111 1111 1111 1111", "+1 555 010 9999", "10.0.0.1", "_", "%"])


@settings(max_examples=500, deadline=None)
@given(st.lists(PARTS, max_size=20).map("".join))
def test_base_kinds_equal_their_patterns(text):
    assert [tuple(s) for s in find_spans(text) if s.kind in BASE_KINDS] == list(plain_spans(text))


def test_checksum_and_context_confirm_further_kinds():
    assert [s.kind for s in find_spans("Konto DE89 3704 0044 0532 0130 00.")] == ["iban"]
    assert find_spans("Konto DE88 3704 0044 0532 0130 00.") == []
    assert [s.kind for s in find_spans("call 555-010-9999")] == ["national_phone"]
    assert find_spans("part 555-010-9999") == []


def test_context_words_count_as_whole_words_only():
    card = "3782 822463 10005"  # a published test number
    assert [s.kind for s in find_spans(f"Visa or Amex {card}")] == ["short_card"]
    assert [s.kind for s in find_spans(f"Kreditkartennummer {card}")] == ["short_card"]
    for text in (f"discard {card}", f"advisable {card}", "basically 555-010-9999", f"{card} {'-' * 35} cardinal",
                 f"discard{'.' * 36}{card}"):
        assert find_spans(text) == [], text
    assert find_spans("serial DE89 3704 0044 0532 0130 00") == []
    assert [s.kind for s in find_spans("IBAN, not serial: DE89 3704 0044 0532 0130 00")] == ["iban"]


def test_account_numbers_of_all_countries():
    for account in ("SK3112000000198742637541", "SI56263300012039086", "HR1210010051863000160", "BG80BNBG96611020345678",
                    "EE382200221020145685", "LV80BANK0000435195001", "LT121000011101001000",
                    "CY17002001280000001200527600", "MT84MALT011000012345MTLCAST001S"):
        assert mask(f"IBAN {account}.") == "IBAN [IBAN].", account


def test_long_texts_take_linear_time():
    assert find_spans("a" * 1_000_000) == find_spans("1" * 1_000_000) == []


def test_masking_keeps_columns_and_nulls(make_docs):
    docs = make_docs([(1, "mail a@b.cd now"), (1, "mail a@b.cd now"), (None, None), (3, "")])
    rows = mask_personal_data(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in rows] == [
        (None, None, None), (1, "mail [EMAIL] now", 16), (1, "mail [EMAIL] now", 16), (3, "", 0)]
    assert mask("a@b.cd 10.0.0.1") == "[EMAIL] [IP]"
    assert docs.select(personal_data("text").alias("s")).where("size(s) > 0").count() == 2
