"""Rows of the text jobs are exact where a text reader would change them."""

from wordmill.plans import dictionary, logs


def test_words_and_lines_keep_marks_and_returns(spark, tmp_path):
    # A byte order mark sorts after ASCII, so it begins the output if nothing else is there.
    rows = [("p", i, w, None, None) for i, w in enumerate(["﻿b", "﻿b x﻿"])]
    kind = "path string, line_offset long, line string, written_at timestamp, received_at timestamp"
    spark.createDataFrame(rows, kind).write.parquet(str(tmp_path / "log_lines.parquet"))
    counts = {r.word: r.cnt for r in logs.log_word_count_job(spark, str(tmp_path)).collect()}
    assert counts == {"﻿b": 2, "x﻿": 1}

    lines = [("v", 0, "﻿word a\rb,c"), ("v", 20, "alone")]
    spark.createDataFrame(lines, "source string, line_offset long, line string").write.parquet(str(tmp_path / "dict_lines.parquet"))
    written = [r.line for r in dictionary.write_kv_text_query(spark, str(tmp_path)).collect()]
    assert sorted(written) == ["alone\t", "﻿word\ta\rb,c"]
