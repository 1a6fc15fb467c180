"""Tests for the HTTP client using mocked responses. The URL, API key and replies are synthetic."""

import io
import json
import urllib.error
import urllib.request

import pytest

from offerchef.dataset import Dataset
from offerchef.models.chat import ChatRequest, ModelError, TransientModelError
from offerchef.models.hosted import HostedChatModel
from offerchef.operators.generation import Generator
from offerchef.plans.inputs import restore_inputs
from offerchef.plans.live import (
    MODEL_CONF_PREFIX,
    build_hosted_generator,
    recipe_job_live_model,
)
from offerchef.sources.lake import Lake
from offerchef.sources.publish import PublishError
from tests.helpers import collect_rows, session_settings
from tests.shop import BREAD, MILK, MONDAY, TUESDAY, make_offer, write_shop
from tests.spy import StubTransport

URL = "https://models.example/v1/chat/completions"
REQUEST = ChatRequest("Kuvaj.", "['ČAJ']")


@pytest.fixture
def respond(monkeypatch):
    """Provide a function that mocks the service response and returns the captured requests."""
    monkeypatch.setenv("OFFERCHEF_MODEL_KEY", "made-up-key")

    def set_response(response):
        sent_requests = []

        def urlopen(http_request, timeout):
            sent_requests.append(http_request)
            if isinstance(response, Exception):
                raise response
            if isinstance(response, bytes):
                return io.BytesIO(response)
            return io.BytesIO(json.dumps({"choices": [response]}).encode())

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return sent_requests

    return set_response


def make_http_error(status, body="", headers=None):
    return urllib.error.HTTPError(
        URL, status, "", headers or {}, io.BytesIO(body.encode())
    )


def test_sends_system_and_user_messages_at_temperature_zero(respond):
    sent_requests = respond({"message": {"content": "Čaj"}, "finish_reason": "stop"})
    assert HostedChatModel(URL, "cook").complete(REQUEST) == "Čaj"
    assert json.loads(sent_requests[0].data) == {
        "model": "cook",
        "temperature": 0,
        "messages": [
            {"role": "system", "content": "Kuvaj."},
            {"role": "user", "content": "['ČAJ']"},
        ],
    }
    assert sent_requests[0].unredirected_hdrs == {"Authorization": "Bearer made-up-key"}


def test_api_key_header_is_configurable(respond):
    sent_requests = respond({"message": {"content": "Čaj"}})
    HostedChatModel(URL, key_header="api-key").complete(REQUEST)
    assert sent_requests[0].unredirected_hdrs == {"Api-key": "made-up-key"}


@pytest.mark.parametrize(
    "response, kind, code",
    [
        (make_http_error(429), TransientModelError, "rate_limited"),
        (make_http_error(503), TransientModelError, "http_503"),
        (TimeoutError(), TransientModelError, "timeout"),
        (urllib.error.URLError("no route"), TransientModelError, "unreachable"),
        (
            make_http_error(400, '{"error": {"code": "context_length_exceeded"}}'),
            ModelError,
            "too_long",
        ),
        (make_http_error(401, "<html>"), ModelError, "http_401"),
        ({"finish_reason": "content_filter"}, ModelError, "filtered"),
        (
            {"message": {"content": "Soup\n- Mil"}, "finish_reason": "length"},
            ModelError,
            "cut_off",
        ),
        (b'{"choices": [{"mess', TransientModelError, "broken_reply"),
        (b'{"choices": []}', TransientModelError, "broken_reply"),
        ({"message": {"content": 7}}, TransientModelError, "broken_reply"),
    ],
)
def test_classifies_transient_and_permanent_errors(respond, response, kind, code):
    respond(response)
    with pytest.raises(ModelError) as exc_info:
        HostedChatModel(URL).complete(REQUEST)
    assert (exc_info.type, exc_info.value.code) == (kind, code)


def test_propagates_retry_after_header(respond):
    respond(make_http_error(429, headers={"Retry-After": "7"}))
    with pytest.raises(TransientModelError) as exc_info:
        HostedChatModel(URL).complete(REQUEST)
    assert exc_info.value.retry_after == 7


def test_rejects_unencrypted_http_url():
    with pytest.raises(ValueError):
        HostedChatModel("http://models.example")


def test_builds_generator_from_session_config(spark):
    assert build_hosted_generator(spark) is None
    conf = {"url": URL, "name": "cook", "maxInFlight": "4"}
    with session_settings(
        spark, {f"{MODEL_CONF_PREFIX}.{key}": conf[key] for key in conf}
    ):
        generator = build_hosted_generator(spark)
    assert (generator.model, generator.max_in_flight) == (
        HostedChatModel(URL, "cook"),
        4,
    )


def test_live_job_warns_when_no_model_is_configured(spark, tmp_path, caplog):
    result = recipe_job_live_model(spark, write_shop(tmp_path, [make_offer("a", MILK)]))
    assert collect_rows(result.select("opco", "customer_hash", "model")) == [
        ("RS", "a", "stand-in")
    ]
    assert "not recipes" in caplog.text


def test_live_job_does_not_publish_when_executors_lack_api_key(spark, tmp_path):
    conf = {"url": URL, "keyVariable": "OFFERCHEF_UNSET_KEY"}
    with session_settings(
        spark, {f"{MODEL_CONF_PREFIX}.{key}": conf[key] for key in conf}
    ):
        with pytest.raises(
            PublishError, match="1 of 1 calls for RS failed"
        ) as exc_info:
            recipe_job_live_model(spark, write_shop(tmp_path, [make_offer("a", MILK)]))
    failures_df = spark.read.parquet(str(exc_info.value).rpartition("see ")[2])
    assert collect_rows(failures_df.select("customer_hash", "error")) == [
        ("a", "no_key")
    ]


def test_live_job_publishes_to_lake_but_rejects_truncated_responses_and_digests(
    spark, tmp_path, monkeypatch, request
):
    dataset = Dataset(
        spark,
        write_shop(tmp_path, [make_offer("a", MILK, MONDAY), make_offer("a", BREAD)]),
    )
    lake = Lake(spark, f"{tmp_path}/lake")
    for opco in dataset.prompter.opcos:
        for day in (MONDAY, TUESDAY):
            restore_inputs(dataset, lake, opco, day)
    spark.sql("CREATE DATABASE hosted")
    spark.catalog.setCurrentDatabase("hosted")
    request.addfinalizer(lambda: spark.catalog.setCurrentDatabase("default"))
    monkeypatch.setitem(
        spark.sparkContext.environment, "OFFERCHEF_MODEL_KEY", "made-up-key"
    )
    generator = Generator(HostedChatModel(URL, "cook", transport=StubTransport()))

    result = recipe_job_live_model(
        spark, dataset.data_dir, MONDAY, lake.root, generator
    )
    assert collect_rows(result.drop("timestamp")) == [
        ("RS", "a", "Stew of ['MILK']", "cook")
    ]
    with pytest.raises(PublishError):
        recipe_job_live_model(spark, dataset.data_dir, TUESDAY, lake.root, generator)
    with pytest.raises(ValueError, match="Digests must not be published"):
        recipe_job_live_model(spark, dataset.data_dir, TUESDAY, lake.root)
    assert collect_rows(spark.table("recipes_rs").select("recipe")) == [
        ("Stew of ['MILK']",)
    ]
