"""Tests for chat perspective rotation. All chat turns in this file are synthetic."""

from itertools import groupby
from operator import itemgetter

from listenlake.llm import queries
from listenlake.llm.chat import ChatTemplate, rotate_perspectives
from tests.comparing import assert_same_result, get_physical_plan, run_sql
from tests.llm.corpora import read_parquet_rows, with_clashing_columns

PLAIN = ChatTemplate(
    system="[rules]", assistant="[me]", user="[%s]", end=";", separator=" "
)


def make_turns_df(spark, rows: list[tuple]):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_clashing_columns(turns_df)


def collect_renderings(rotated_df) -> dict[tuple, tuple[str, list[str]]]:
    """Map each (conv_id, participant) to its rendered text and the text of its loss spans."""
    renderings = {}
    for row in rotated_df.collect():
        assert row[:2] not in renderings
        assert row.n_loss_chars == sum(end - start for start, end in row.loss_spans)
        renderings[row[:2]] = row.text, [
            row.text[start:end] for start, end in row.loss_spans
        ]
    return renderings


def render_reference(
    rows: list[tuple], template: ChatTemplate = ChatTemplate()
) -> list[tuple]:
    """Compute the expected rows in plain Python by rendering turns sequentially."""
    results = []
    for conv_id, turns in groupby(sorted(rows), itemgetter(0)):
        turns = [turn[2:] for turn in turns]
        for participant in sorted({speaker for speaker, _ in turns} - {"system"}):
            role_headers = {participant: template.assistant, "system": template.system}
            text, loss_spans = "", []
            for speaker, message in turns:
                text += role_headers.get(speaker, template.user % speaker)
                if speaker == participant:
                    loss_spans.append(
                        (len(text), len(text) + len(message + template.end))
                    )
                text += message + template.end + template.separator
            n_loss_chars = sum(end - start for start, end in loss_spans)
            results.append(
                (conv_id, participant, len(turns), text, loss_spans, n_loss_chars)
            )
    return results


def test_query_matches_reference_sql_without_python_udfs(spark, small_folder):
    rotated_df = queries.chat_perspectives(spark, small_folder)
    assert "Python" not in get_physical_plan(rotated_df)
    expected = run_sql(small_folder, queries.CHAT_RENDERINGS_SQL)
    assert_same_result(rotated_df.select(*expected.column_names), expected)
    get_turn_fields = itemgetter("conv_id", "turn", "role", "text")
    rows = list(map(get_turn_fields, read_parquet_rows(small_folder, "conversations")))
    assert sorted(rotated_df.collect()) == render_reference(rows)


def test_renders_each_speaker_as_assistant(spark):
    messages = [
        ("system", "Be kind"),
        ("kit", "Hi 😀"),
        ("lou", "Hey"),
        ("max", "Yo"),
        ("kit", "Bye"),
    ]
    turns_df = make_turns_df(
        spark, [(7, n, *turn) for n, turn in reversed(list(enumerate(messages)))]
    )
    assert collect_renderings(rotate_perspectives(turns_df, template=PLAIN)) == {
        (7, "kit"): (
            "[rules]Be kind; [me]Hi 😀; [lou]Hey; [max]Yo; [me]Bye; ",
            ["Hi 😀;", "Bye;"],
        ),
        (7, "lou"): (
            "[rules]Be kind; [kit]Hi 😀; [me]Hey; [max]Yo; [kit]Bye; ",
            ["Hey;"],
        ),
        (7, "max"): (
            "[rules]Be kind; [kit]Hi 😀; [lou]Hey; [me]Yo; [kit]Bye; ",
            ["Yo;"],
        ),
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, None, "b", "last"), (None, 1, "b", "x"), (None, 1, "b", "x")]
    rows += [(None, 1, None, None), (None, 0, " ", ""), (2, 0, "system", "alone")]
    assert collect_renderings(
        rotate_perspectives(make_turns_df(spark, rows), template=PLAIN)
    ) == {
        (None, "b"): (
            "[unknown]; [me]x; [me]x; [unknown]; [me]last; ",
            ["x;", "x;", "last;"],
        ),
        (None, "unknown"): ("[me]; [b]x; [b]x; [me]; [b]last; ", [";", ";"]),
    }


def test_renders_long_and_sparsely_numbered_conversations_in_full(cramped_spark):
    rows = [(1, n // 20 * 3, "abc"[n % 3], f"t{n} 😀") for n in range(5000)]
    rows += [(1, -1, "system", "Be kind"), (1, 50, "a", "z" * 10**6)]
    rows += [(2, 0, "a", "one"), (2, 1000, "b", "two"), (2, 2000, "a", "three")]
    rotated_df = rotate_perspectives(make_turns_df(cramped_spark, rows))
    assert sorted(rotated_df.collect()) == render_reference(rows)


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(make_turns_df(spark, [])).collect() == []
