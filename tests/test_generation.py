import time

import pytest

from offerchef.models.chat import TransientModelError
from offerchef.operators.answer_cache import AnswerCache
from offerchef.operators.generation import DRY_RUN_GENERATOR, Generator
from offerchef.session import run_in_worker_pool
from tests.by_hand import stub_recipe
from tests.helpers import assert_same_rows
from tests.spy import CrashingModel, SpyModel, StallingModel


def requests(spark, prompts):
    rows = [("RS", "system", prompt, prompt) for prompt in prompts]
    schema = "opco string, system_message string, prompt string, label string"
    return spark.createDataFrame(rows, schema)


def test_failures_become_rows_and_only_transient_errors_are_retried(spark, tmp_path):
    spy = SpyModel(tmp_path, refuses="no", throttles="later", crashes="bug")
    generator = Generator(spy, max_attempts=3, backoff_seconds=0.01)
    responses = generator.generate(requests(spark, ["fine", "no", "later", "bug"]))
    assert_same_rows(
        responses.drop("opco"),
        [
            ("fine", stub_recipe("fine"), None, 1),
            ("no", None, "refused", 1),
            ("later", None, "rate_limited", 3),
            ("bug", None, "KeyError", 1),
        ],
    )
    assert responses.count() == 4
    assert spy.prompts() == ["bug", "fine", "later", "later", "later", "no"]


@pytest.mark.parametrize("max_in_flight, calls_per_task", [(2, 1), (5, 2), (3, 8)])
def test_calls_in_flight_are_limited(spark, tmp_path, max_in_flight, calls_per_task):
    spy = SpyModel(tmp_path, seconds=0.03)
    generator = Generator(
        spy, max_in_flight=max_in_flight, calls_per_task=calls_per_task
    )
    generator.generate(requests(spark, map(str, range(60))))
    calls = spy.calls()
    in_flight = [
        sum(c["started"] <= call["started"] < c["ended"] for c in calls)
        for call in calls
    ]
    assert len(calls) == 60
    assert min(calls_per_task, max_in_flight) <= max(in_flight) <= max_in_flight


def test_retry_after_delay_is_capped(spark):
    class RateLimitedModel:
        def complete(self, request):
            raise TransientModelError("rate_limited", retry_after=3_600)

    start_time = time.monotonic()
    responses = Generator(RateLimitedModel(), max_pause_seconds=0.01).generate(
        requests(spark, "a")
    )
    assert_same_rows(responses.select("error", "attempts"), [("rate_limited", 3)])
    assert time.monotonic() - start_time < 600


def test_limits_must_be_positive(tmp_path):
    with pytest.raises(ValueError):
        Generator(SpyModel(tmp_path), max_attempts=0)


def test_model_is_called_only_for_cache_misses(spark, tmp_path, both_plans):
    cache = AnswerCache(spark, str(tmp_path / "cache"))
    first_spy = SpyModel(tmp_path / "first", refuses="b")
    responses = cache.answer(
        requests(spark, "aaaaaab"), Generator(first_spy, commit_every=1)
    )
    expected = [("a", stub_recipe("a"))] * 6 + [("b", None)]
    assert_same_rows(responses.select("label", "recipe"), expected)
    assert first_spy.prompts() == ["a", "b"]

    second_spy = SpyModel(tmp_path / "second")
    responses = cache.answer(requests(spark, "abc"), Generator(second_spy))
    assert_same_rows(
        responses.select("label", "recipe"), [(p, stub_recipe(p)) for p in "abc"]
    )
    assert second_spy.prompts() == ["b", "c"]


def test_cache_entries_are_keyed_by_model(spark, tmp_path):
    cache = AnswerCache(spark, str(tmp_path / "cache"))
    spy = SpyModel(tmp_path / "calls")
    cache.answer(requests(spark, "a"), DRY_RUN_GENERATOR)
    assert cache.answer(requests(spark, "a"), Generator(spy)).count() == 1
    assert spy.prompts() == ["a"]


def test_batches_are_bounded_and_contain_each_request_once(spark, tmp_path):
    generator = Generator(SpyModel(tmp_path), max_in_flight=2, commit_every=4)
    prompts = sorted(map(str, range(30)))
    batches = list(generator.instalments(requests(spark, prompts).coalesce(1)))
    assert [batch.count() for batch in batches] == [8, 8, 8, 6]
    responses = generator.generate(requests(spark, prompts)).select("label", "recipe")
    assert_same_rows(responses, [(prompt, stub_recipe(prompt)) for prompt in prompts])
    assert generator.model.prompts() == prompts


def test_slow_call_does_not_block_other_batches(spark, tmp_path):
    model = StallingModel(tmp_path / "calls", slow_prompt="a", n_others=5)
    generator = Generator(model, max_in_flight=2, commit_every=1)
    responses = generator.generate(requests(spark, "abcdef").coalesce(1)).select(
        "label", "recipe"
    )
    assert_same_rows(responses, [(prompt, stub_recipe(prompt)) for prompt in "abcdef"])


def test_concurrency_limit_is_shared_across_workers(spark, tmp_path):
    spy = SpyModel(tmp_path, seconds=0.1)
    prompts = sorted(map(str, range(48)))
    generator = Generator(spy, max_in_flight=5, calls_per_task=2, commit_every=8)
    assert generator.generate(requests(spark, prompts).coalesce(1)).count() == 48
    calls = spy.calls()
    in_flight = [
        sum(c["started"] <= call["started"] < c["ended"] for c in calls)
        for call in calls
    ]
    assert max(in_flight) <= 5
    assert spy.prompts() == prompts


def test_worker_pool_stops_scheduling_after_failure(spark):
    started_items = []

    def process_item(item):
        started_items.append(item)
        if item == 0:
            raise OSError("disk full")
        time.sleep(0.05)

    with pytest.raises(OSError):
        run_in_worker_pool(spark, process_item, range(1000), n_lanes=2)
    assert len(started_items) < 1000


def test_task_retry_repeats_only_uncommitted_calls(spark, tmp_path):
    model = CrashingModel(tmp_path / "calls", fatal_prompt="27")
    prompts = sorted(map(str, range(30)))
    generator = Generator(model, max_in_flight=2, commit_every=5)
    responses = generator.generate(requests(spark, prompts).coalesce(1)).select(
        "label", "recipe"
    )
    assert_same_rows(responses, [(prompt, stub_recipe(prompt)) for prompt in prompts])
    assert model.prompts().count("27") == 2
    assert len(model.calls()) <= len(prompts) + 2 * 5


def test_interrupted_run_preserves_committed_batches(spark, tmp_path):
    cache = AnswerCache(spark, str(tmp_path / "cache"))
    prompts = sorted(map(str, range(30)))
    spy = SpyModel(tmp_path / "calls")

    class InterruptingGenerator(Generator):
        def calls(self, pending):
            if spy.calls():
                raise KeyboardInterrupt
            return Generator(spy).calls(pending)

    generator = InterruptingGenerator(spy, max_in_flight=2, commit_every=5)
    with pytest.raises(KeyboardInterrupt):
        cache.answer(requests(spark, prompts), generator)
    assert 0 < cache.read().count() < 30
    cache.answer(requests(spark, prompts), Generator(spy))
    assert spy.prompts() == prompts
