from txnscope.llm.text import WordTable


def test_table_stays_under_its_bytes():
    table = WordTable(lambda word: word * 2, most_bytes=50_000)
    for i in range(3000):
        word = b"%d" % i * (1 + i % 2000)
        assert table[word] == word * 2
        assert table.bytes <= 50_000 and sum(map(len, table.values())) <= 50_000
    assert max(map(len, table)) <= WordTable.LONGEST_KEPT
