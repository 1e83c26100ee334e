"""Fuzz data for a store. Values are drawn from small pools, so ties, key collisions and cycles are common."""

import json
import random
from pathlib import Path

from spanloom.dashboards import ORDER_OPERATION
from tests.builders import SECOND_NS, T0_NS, append_table_file, payload

_TEXTS = ["", " ", "a", "A", "é", "é", "￿", "😀", "a,b=c", "x\ny"]
_SERVICES = [
    None,
    "",
    "checkout",
    "Checkout",
    "frontend",
    "frontend-",
    "frontend-😀",
    "payment",
    "cart",
    "nginx-demo",
]
_DECIMALS = [
    "0",
    "-0.005",
    "1234.565",
    "400",
    "399.99",
    "007",
    "",
    "-",
    "NaN",
    "1e3",
    " 5",
    "5\n",
    "12,50",
]
_SECONDS = [
    -86_401,
    0,
    1,
    599,
    600,
    3_599,
    3_600,
    21_600,
    86_399,
    86_400,
    151_200,
    172_800,
]
_METRICS = [
    *(
        "system.cpu.utilization",
        "container.cpu.utilization",
        "container.memory.percent",
        "redis.memory.used",
    ),
    *("system.memory.usage", "system.network.io", "queue.depth"),
]
_ACCESS_LOG_VALUES = {
    "status": ["200", "404", "429", "503", "5", "", "4xx"],
    "remote_addr": _TEXTS,
    "request": [
        "GET /a?x=1 H",
        "POST /a H",
        "GET /A/ H",
        "GET ? H",
        "GET  /a H",
        "-",
        "GET /😀 H",
    ],
    "body_bytes_sent": [*_DECIMALS, "9" * 12, "9" * 13],
    "upstream_response_time": _DECIMALS,
}


class _RandomRowGenerator(random.Random):
    def some(self, choices: dict[str, list]) -> dict:
        """Return a random subset of the keys in random order, each mapped to one of its candidate values."""
        keys = self.sample(list(choices), self.randint(0, len(choices)))
        return {key: self.choice(choices[key]) for key in keys}

    def each(self, **choices: list) -> dict:
        return {key: self.choice(values) for key, values in choices.items()}

    def counts(self, length: int) -> list[int]:
        return self.choices([0, 0, 1, 5, 20], k=length)

    def stored(self, services: list = _SERVICES) -> dict:
        offset_seconds = self.choice(_SECONDS)
        return {
            "ts_ns": T0_NS + offset_seconds * SECOND_NS + self.choice([0, 0, 1]),
            "arrived": offset_seconds
            + self.choice([0, 0, 600, 601, -600, 3_600, 86_400, 86_401]),
            "service_name": self.choice(services),
            "resource_attributes": self.some(
                {"host.name": ["h"], "deployment.environment": ["canary"]}
            ),
        }

    def ids(self) -> dict:
        return self.each(
            trace_id=["", *"aaaaabcdefghijklmno"], span_id=["", *"123456789"]
        )

    def span(self) -> dict:
        attributes = {
            "http.method": ["GET", "get", ""],
            "http.status_code": _DECIMALS,
            "app.order.amount": _DECIMALS,
        }
        event = {
            "event_name": "",
            "event_attributes": self.some({"exception.type": _TEXTS}),
        }
        return (
            self.stored()
            | self.ids()
            | self.each(
                parent_span_id=["", "", "lost", *"123456789"],
                span_name=[ORDER_OPERATION, "￿", "😀"],
                duration_ns=[
                    0,
                    1,
                    1_000_001,
                    50_000_000,
                    5 * SECOND_NS,
                    4_000 * SECOND_NS,
                    90_000 * SECOND_NS,
                ],
                status_code=[
                    "STATUS_CODE_ERROR",
                    "STATUS_CODE_ERROR",
                    "STATUS_CODE_OK",
                ],
                span_attributes=[self.some(attributes | {self.choice(_TEXTS): _TEXTS})],
                span_events=[[], [event], [event, event]],
            )
        )

    def log(self) -> dict:
        return (
            self.stored([*_SERVICES, *["nginx-demo"] * 5])
            | self.ids()
            | self.each(
                severity_text=[None, "", "ERROR", "eRRor", "ERROR ", "Debug", "FATAL"],
                body=[
                    None,
                    "",
                    "😀",
                    "￿",
                    "x\nconnection refused",
                    "Connection refused",
                ],
                log_attributes=[self.some(_ACCESS_LOG_VALUES)],
            )
        )

    def point(self, names: list[str], **choices: list) -> dict:
        attributes = self.some({"state": ["user"], "rpc.service": [""]})
        common = self.each(
            metric_name=names,
            temporality=[1, 2, 2],
            obs_count=[0, 5, 9],
            point_attributes=[attributes],
        )
        return self.stored([None, "cart"]) | common | self.each(**choices)

    def number(self) -> dict:
        values = [None, float("nan"), float("inf"), 0.0, -2.5, 0.25, 1024.0, 3e12]
        return self.point(
            _METRICS, metric_value=values, is_monotonic=[True, True, False]
        )

    def histogram(self) -> dict:
        bounds = self.choice([[], [10.0, 20.0], [10.0, 20.0], [-1.0]])
        counts = self.counts(len(bounds) + self.choice([1, 1, 1, 0]))
        sums = [None, 1.5, 8.0]
        return self.point(
            ["rpc.server.duration"],
            explicit_bounds=[bounds],
            bucket_counts=[counts],
            obs_sum=sums,
        )

    def summary(self) -> dict:
        quantile_choices = [[], [(0.5, 1.0)], [(0.5, 1.0), (1.0, 2.0)], [(0.0, 9.0)]]
        return self.point(["m"], obs_sum=[0.0, 2.5], quantiles=quantile_choices)

    def exp_histogram(self) -> dict:
        bucket_fields = {
            f"{sign}_offset": [-9, -1, 0, 3] for sign in ("positive", "negative")
        }
        bucket_fields |= {
            f"{sign}_counts": [[], self.counts(2), self.counts(7)]
            for sign in ("positive", "negative")
        }
        name, scales = self.choice([("coarse", [-2, 0, 5]), ("fine", [1, 2, 20])])
        return self.point(
            [name],
            obs_sum=[None, 1.0],
            exp_scale=scales,
            zero_count=[0, 2],
            **bucket_fields,
        )

    def line(self, text: str, file_name: str) -> dict:
        variants = [
            text,
            text,
            text,
            text,
            f" \t{text}\r",
            text[:-1],
            f"{text} x",
            f"[{text}]",
            " ",
            "null",
        ]
        return self.each(
            raw_line=variants,
            arrived=_SECONDS,
            file_name=[file_name] * 9 + ["in/other.json"],
        )

    def access_line(self) -> dict:
        timestamps = [
            "03/Jun/2025:02:00:00 +0200",
            "3/Jun/2025:00:59:59 -0000",
            "29/Feb/2025:00:00:00 +0000",
            None,
            5,
        ]
        fields = self.some(
            _ACCESS_LOG_VALUES
            | {
                "status": [200, "503", None],
                "cache_hit": [True],
                "source": ["edge", None],
            }
        )
        text = json.dumps(
            fields | self.each(time_local=timestamps),
            ensure_ascii=self.choice([True, False]),
        )
        return self.line(text, "in/access.log")

    def payload_line(self) -> dict:
        timestamps = ["0", str(T0_NS + 1), T0_NS + 999, str(T0_NS + 7_200 * SECOND_NS)]
        values = [
            {},
            {"intValue": "-7"},
            {"intValue": 7},
            {"boolValue": True},
            {"doubleValue": 2.5},
        ]
        values += [{"stringValue": text} for text in _TEXTS]
        attributes = [
            [self.each(key=["a", "A", "a.b", "😀"], value=values) for _ in range(4)]
        ]
        timestamp_keys = (
            "timeUnixNano",
            "startTimeUnixNano",
            "endTimeUnixNano",
            "observedTimeUnixNano",
        )
        common_fields = dict.fromkeys(timestamp_keys, timestamps) | {
            "attributes": attributes
        }
        buckets = [{}, {"offset": -3, "bucketCounts": ["1", 0]}]
        point = self.some(common_fields) | self.some(
            dict(
                asInt=["3", 4],
                asDouble=[0.5],
                count=["2"],
                sum=[1],
                bucketCounts=[["1", 2]],
                explicitBounds=[[5]],
            )
            | dict(
                scale=[-1],
                zeroCount=[1],
                positive=buckets,
                negative=buckets,
                quantileValues=[[], [{}, {"value": 2}]],
            )
        )
        metric_data = self.some(
            {"aggregationTemporality": [1, 2], "isMonotonic": [True, False]}
        ) | {"dataPoints": [point]}
        records = {
            "traces": self.some(common_fields)
            | self.some(dict(kind=[0, 3, 6], status=[{}, {"code": 2}], events=[[{}]])),
            "logs": self.some(common_fields)
            | self.some(dict(severityText=["", "é"], body=values, spanId=_TEXTS)),
            "metrics": {
                self.choice(
                    ["gauge", "sum", "histogram", "summary", "exponentialHistogram"]
                ): metric_data
            },
        }
        signal = self.choice(["traces", "logs", "metrics", "metrics"])
        record = records[signal] | self.some({"name": _TEXTS, "unit": ["", "s"]})
        return self.line(
            payload(signal, record, record, service=self.choice(_SERVICES)),
            f"in/{signal}.json",
        )

    def legacy(self) -> dict:
        return self.each(
            row_type=["span", "log", "Log", None],
            span_name=[None, ""],
            old_body=[None, "b"],
            duration_ms=[
                None,
                -0.1,
                0.0,
                0.0000015,
                241.036,
                9.3e12,
                float("nan"),
                float("inf"),
            ],
            string_attributes=[self.some({"http.status_code": _TEXTS})],
            number_attributes=[
                self.some({"http.status_code": [200.0, 2.5, 12345678.0], "n": [1.0]})
            ],
        )


def write_fuzz_store(store: Path, seed: int, n_rows: int = 1_500) -> None:
    generator = _RandomRowGenerator(seed)
    row_factories = {
        "spans": generator.span,
        "log_records": generator.log,
        "metrics_gauge": generator.number,
        "metrics_sum": generator.number,
        "metrics_histogram": generator.histogram,
        "metrics_summary": generator.summary,
        "metrics_exp_histogram": generator.exp_histogram,
        "access_lines": generator.access_line,
        "otlp_lines": generator.payload_line,
        "legacy_stream": generator.legacy,
    }
    for name, make_row in row_factories.items():
        append_table_file(store, name, [make_row() for _ in range(n_rows)])
