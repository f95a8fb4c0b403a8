from costloom.llm.__main__ import main
from tests.support import read_stored_rows


def test_format_chats_writes_one_example_per_reply(spark, small_dir, tmp_path):
    main(["format-chats", small_dir, str(tmp_path / "examples.parquet")])
    replies = [
        turn
        for turn in read_stored_rows(small_dir, "conversations")
        if turn["role"] == "assistant"
    ]
    assert len(read_stored_rows(tmp_path, "examples")) == len(replies) > 0
