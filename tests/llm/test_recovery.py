"""Test that operators with intermediate state produce the same results when failed tasks are retried."""

from pitmetry.llm.common.tokens import TokenizerSpec
from pitmetry.llm.packing import pack_sequences
from pitmetry.llm.repeats import find_repeats
from pitmetry.llm.sharding import read_shards, write_shards
from pitmetry.llm.token_files import read_tokens, write_tokens
from pitmetry.session import get_shared_dir
from pitmetry.sources.files import FileSystem
from tests.llm.corpus import make_df, random_text
from tests.test_recovery import fail_first_attempt


def test_task_retries_preserve_results_and_leave_no_scratch_tables(spark, tmp_path):
    tokenizer_spec = TokenizerSpec.load("byte_bpe_50k.json")

    def run_operators(docs_df, output_dir):
        write_shards(docs_df, f"{output_dir}/shards", ["text"], shards=3)
        write_tokens(docs_df, f"{output_dir}/tokens", tokenizer_spec, end_id=0)
        stored_dfs = read_shards(spark, f"{output_dir}/shards"), read_tokens(
            spark, f"{output_dir}/tokens"
        )
        return [
            sorted(df.collect())
            for df in (
                *stored_dfs,
                find_repeats(docs_df),
                pack_sequences(docs_df, tokenizer_spec, 0),
            )
        ]

    docs_df = make_df(spark, [(n, random_text(n % 30, 60)) for n in range(40)])
    assert run_operators(
        fail_first_attempt(docs_df), tmp_path / "troubled"
    ) == run_operators(docs_df, tmp_path / "calm")
    assert not FileSystem(spark, get_shared_dir(spark)).glob(
        get_shared_dir(spark), "pitmetry/steps-*"
    )
