"""Small fuzzed tables in which nearly every row is an edge case. All values, including malformed text, are synthetic.

Values are drawn from short lists, so ties, duplicate keys and boundary values are common.
"""

from __future__ import annotations

import json
import random

from takebook import layout
from tests.rows import (
    at,
    make_call,
    make_entry,
    make_image_probe_output,
    listed,
    poll,
    make_probe,
    request,
    make_video_probe_output,
)

VIDEOS = [f"/w/take{index}.mp4" for index in range(24)] + [
    "/w/é 'x'.MOV",
    "/top.mp4",
    "/w/both",
]
IMAGES = [
    f"/w/cast/{index}{extension}"
    for index in range(6)
    for extension in (".jpg", ".HEIC", ".heif")
]
IMAGES += ["/w/cast/.heic", "/w/cast.heic/face", '/w/cast/"😀"\\.png', "/w/both"]
VALID_NUMBERS = [
    "0",
    "-0",
    "",
    " 2.5\t",
    "+2",
    ".5",
    "4.",
    "1e1",
    "3",
    "30",
    "30.125",
    "1.005",
    "0.125",
    "7",
    "1e-7",
    "1e21",
]
INVALID_NUMBERS = [
    "-1",
    "5f",
    "1,5",
    "NaN",
    "Infinity",
    "0x10",
    "1e999",
    "１",
    ".",
    "\xa01",
]
RATIOS = ["720:1280", "960:960", "1280:720", "", " 960:960", "16:9"]
SIDE_LENGTHS = [1, 2, 720, 899, 900, 990, 1080, 1100, 1920, 2400, 2401, 4032]
MIXED_TYPE_VALUES = [
    None,
    True,
    7,
    7.5,
    "7",
    "",
    [],
    [1],
    {},
    {"a": {"b": None}},
    2**31,
    -1,
    0,
]
NON_OBJECT_JSON = [None, "", " \r\n", "null", "[]", "[{}]", '"text"', "12"]
NON_OBJECT_JSON += ["{", '{"a":1,}', "{} x", "{}{}", "{'a':1}", "NaN"]
OUTPUTS = [
    "https://o.example/1",
    ["https://o.example/2", 3],
    [{"url": "https://o.example/3"}],
] * 4
OUTPUTS += ["", [], [""], [None, "x"], [{"url": 5}], {"url": "x"}, [["x"]], None]
ERRORS = [
    '{"name":"BusyError","message":"429 wait 8s","status":429,"error":{"b":[1,null],"a":"é"},"stack":"at x\\n at y"}',
    '{"name":5,"message":"","status":"403","error":null,"stack":[]}',
    '{"status":4.0,"error":false,"more":1}',
    '"bare \\u00e9"',
    "socket hang up",
    *filter(None, NON_OBJECT_JSON),
    "",
]
TASK_STATUSES = [
    "PENDING",
    "THROTTLED",
    "RUNNING",
    "FAILED",
    "CANCELLED",
    "failed",
    None,
] + ["SUCCEEDED"] * 5
FAILED_STATUSES = [None, 429, 500, 503] * 2 + [403, 499]
UPLOADS = [
    '"up://a"',
    '{"uri":"up://b"}',
    '{"uri":null,"serviceUri":" up://c"}',
    '{"serviceUri":"12"}',
] * 12
UPLOADS += [
    '""',
    '{"uri":"","serviceUri":"x"}',
    '{"uri":5,"serviceUri":"x"}',
    '{"URI":"x"}',
    '"a" "b"',
    "up://d",
    None,
]
WARNINGS = [
    "Clip is short. 2.00s",
    "Clip is short. 1.00s",
    "Image is small.",
    "clip is short",
    "",
    "(none)",
    5,
    None,
]
CHECKLIST_LINES = [
    *(
        f"{indent}## {title}"
        for title in ("Acceptance checks", "Failure notes", "Next step")
        for indent in ("", " \t")
    ),
    *(
        "## Other",
        "## ",
        "##  Next step",
        "## Next step\r",
        "### Failure notes",
        "## Acceptance checks too",
        "",
        "\r",
    ),
    *(
        "- [x] Mouth",
        "- [X]Eyes \r",
        "  - [ ] Mouth",
        "- [ ]",
        "- [x]",
        "- [y] Mouth",
        "* [x] Mouth",
        "- [ ] a: b",
    ),
    *(
        "- Mouth issue: soft",
        "- Angle :x:y",
        "- Angle issue: \r",
        "- : blank",
        "-Mouth: tight",
        "x ## Next step",
    ),
]
VALID_TIMESTAMPS = [
    f"2025-0{month}-{day}T23:59:59.999Z"
    for month in (1, 3, 5)
    for day in ("01", "02", "07", "08", "31")
]
INVALID_TIMESTAMPS = [
    "2025-02-30T00:00:00.000Z",
    "2025-01-01T24:00:00.000Z",
    "2025-01-01T00:00:60.000Z",
    "2025-01-01T00:00:00Z",
]
RUN_IDS = [f"2025-01-01T00-00-{index:02d}-000Z" for index in range(90)]
RUN_IDS += [
    "latest",
    "Latest",
    "_a",
    "-a",
    ".a",
    "a b",
    "a%2Fb",
    "é",
    "e\u0301",
    "😀",
    "\uffee",
    "1",
    "l" * 300,
]


class _FuzzRandom(random.Random):
    def mostly(self, default: object, alternatives: list, odds: float = 0.15) -> object:
        """Return one of `alternatives` with probability `odds`, otherwise `default`."""
        return self.choice(alternatives) if self.random() < odds else default

    def hot(self, keys: list) -> object:
        """Pick a key with skew: the first key a third of the time, otherwise a uniformly random one."""
        return self.mostly(keys[0], keys, odds=2 / 3)

    def spoiled(self, value: object) -> object:
        """Return the JSON value with a few fields randomly dropped or replaced by values of other types."""
        if isinstance(value, dict):
            value = {
                key: self.spoiled(field_value)
                for key, field_value in value.items()
                if self.random() > 0.03
            }
        return self.mostly(value, MIXED_TYPE_VALUES, odds=0.04)

    def text_of(self, record: dict) -> str | None:
        valid_json = json.dumps(
            self.spoiled(record),
            indent=self.choice([None, 2]),
            ensure_ascii=self.random() < 0.5,
        )
        return self.mostly(
            valid_json,
            [
                *NON_OBJECT_JSON,
                valid_json[:-1],
                valid_json + ",{}",
                f" {valid_json}\r\n",
                "{}",
            ],
            odds=0.12,
        )


def _generate_request(rng: _FuzzRandom, request_id: int) -> dict:
    def fuzz_path(path: str) -> str | None:
        variants = [
            path[3:],
            f".{path[2:]}/",
            f"/../x/..//{path}",
            path.upper(),
            f"{path} ",
            "",
            None,
            "..",
            "~",
        ]
        return rng.mostly(path, variants)

    def generate_numeric_arg(odds: float) -> str | None:
        return rng.mostly(None, VALID_NUMBERS * 4 + INVALID_NUMBERS, odds)

    return request(
        request_id,
        minute=rng.choice([0, 30, 60, 60 + 1e-6 / 60]) + 61 * rng.randrange(40),
        work_dir=rng.mostly("/w", ["/w/", "/", "/W", "/w/cast/.."]),
        video_arg=fuzz_path(rng.hot(VIDEOS)),
        image_arg=fuzz_path(rng.hot(IMAGES)),
        output_dir=rng.mostly(
            None,
            ["runs/latest"] * 6 + ["", "/", "../../é x", "runs/latest/review.md"],
            odds=0.4,
        ),
        run_label=rng.mostly(
            None, ["", "Ab É--x_!", "--", "İK", "try 2\n", "x" * 300], odds=0.5
        ),
        trim_start=generate_numeric_arg(0.3),
        trim_duration=generate_numeric_arg(0.3),
        timeout_minutes=generate_numeric_arg(0.2),
        ratio=rng.mostly(None, RATIOS),
        has_api_key=rng.mostly(True, [False, None], odds=0.05),
        **{
            flag: rng.mostly(False, [True, None], 0.4)
            for flag in ("preflight_only", "no_auto_crop", "no_auto_trim")
        },
    )


def _probe(rng: _FuzzRandom, kind: str, **key_columns) -> dict:
    width = rng.choice(SIDE_LENGTHS)
    height = rng.choice(SIDE_LENGTHS)
    if kind == "video":
        frame_rates = [
            "30000/1001",
            "25/1",
            "24/1/7",
            "0/0",
            "30",
            "/2",
            "30/",
            "",
            "1.5/0.7",
            "-1/1",
            "N/A",
            "1/16",
        ]
        duration = rng.mostly(
            rng.choice(["3", "4.0", "6", "6.001", "10", "30", "31.5"]),
            ["0", "N/A", "1e1", "2."],
        )
        rate_fields = {
            name: rng.choice(frame_rates) for name in ("avg_frame_rate", "r_frame_rate")
        }
        document = json.loads(
            make_video_probe_output(
                width,
                height,
                duration,
                rng.mostly("123", ["1.0", "9" * 30]),
                **rate_fields,
            )
        )
        streams = [rng.spoiled(document["streams"][0]), {"width": 5}]
        output = rng.text_of(document | {"streams": streams[: rng.mostly(1, [0, 2])]})
    else:
        base_output = make_image_probe_output(
            rng.mostly(width, ["<nil>", 0, 2**31, 2**31 - 1, "007"], odds=0.08),
            height,
            "png ",
        )
        variants = [
            None,
            base_output.replace("\n", "\r\n"),
            base_output[:-6],
            f"format:x pixelWidth:1 format:\n a b\n{base_output}",
        ]
        output = rng.mostly(base_output, variants)
    return make_probe(
        output,
        rng.choice([-200, -100, 0, 61, 3000]),
        rng.mostly(0, [1, -9], odds=0.05),
        **key_columns,
    )


def _generate_calls_and_polls(
    rng: _FuzzRandom, request_id: int
) -> tuple[list[dict], list[dict]]:
    """Generate the service calls and task polls for one request."""
    minute = rng.randrange(30) * 25 - 5.1
    task_id = rng.mostly(f"task-{request_id}", ["shared", ""], odds=0.08)
    calls = []
    for kind in ("upload_image", "upload_video", "create_task", "download"):
        for _ in range(rng.mostly(1, [0, 2, 2])):
            is_failure = rng.random() < (
                0.9 if 110 < minute < 230 or 410 < minute < 470 else 0.04
            )
            values = {
                "http_status": (
                    rng.choice(FAILED_STATUSES)
                    if is_failure
                    else rng.mostly(200, [None, 199, 299, 300, 500])
                ),
                "task_id": rng.mostly(
                    task_id, [None, f"second-{request_id}"], odds=0.08
                ),
                "response_json": rng.choice(UPLOADS),
                "error_json": rng.choice(ERRORS) if is_failure else None,
            }
            calls.append(
                make_call(
                    request_id,
                    rng.mostly(kind, ["other"], 0.01),
                    minute + rng.mostly(0, [1]),
                    **values,
                )
            )
    polls = []
    for _ in range(rng.randrange(8)):
        status = rng.choice(TASK_STATUSES)
        task_json = rng.text_of(
            {"progress": rng.choice([0, 0.25, 1, 1e-9]), "output": rng.choice(OUTPUTS)}
        )
        poll_row = poll(
            rng.mostly(task_id, ["stuck"]),
            status,
            minute + rng.choice([-1, 0, 2, 2, 3, 7, 15, 15.001, 70]),
        )
        polls.append(poll_row | {"task_json": task_json})
    return calls, polls


def _generate_file_text(rng: _FuzzRandom, file_name: str | None) -> str | None:
    def pick_source_path(paths: list[str]) -> str:
        return rng.mostly(
            rng.hot(paths),
            [f"/w/runs/{run_id}/x" for run_id in RUN_IDS] + ["runs/latest/", ""],
            odds=0.4,
        )

    def generate_probes(**extra_fields) -> dict:
        metadata = {
            "width": rng.choice(SIDE_LENGTHS),
            "height": rng.choice(SIDE_LENGTHS),
            "sizeBytes": rng.mostly(5, [6]),
            **extra_fields,
        }
        return {"source": metadata, "prepared": metadata}

    if file_name == layout.REVIEW:
        checklist = "## Acceptance checks\n" + rng.choice(
            ["- [x] Mouth\n", "- [ ] Mouth\n"]
        )
        return rng.mostly(
            "\n".join(rng.choices(CHECKLIST_LINES, k=18)),
            [None, "", checklist, checklist],
            odds=0.4,
        )
    if file_name == layout.PREFLIGHT:
        preparation = {
            "autoCropApplied": rng.random() < 0.8,
            "autoTrimApplied": rng.random() < 0.5,
            "trimStartSeconds": rng.choice(
                [0, 0.1, 0.1 + 0.2, 5, 12.5, 40, 1e-7, 2e21]
            ),
            "trimDurationSeconds": rng.choice([0.2, 5, 5.0, 6, 7.5, 12345678.9]),
        }
        record = {
            "createdAt": rng.mostly(
                rng.choice(VALID_TIMESTAMPS), INVALID_TIMESTAMPS, odds=0.08
            ),
            "sourceVideo": pick_source_path(VIDEOS),
            "sourceImage": pick_source_path(IMAGES),
            "preflightOnly": rng.random() < 0.4,
            "ratio": rng.choice(RATIOS),
            "preparation": preparation,
            "image": generate_probes(format="heic"),
            "video": generate_probes(duration=rng.choice([2.99, 3, 10, 30, 45])),
            "warnings": rng.choices(WARNINGS, k=rng.randrange(4)),
        }
        return rng.text_of(record)
    error_fields = {
        name: rng.choice(["", "12", "error 503 after 1.5s", "Error ٣"])
        for name in ("message", "failure", "name")
    }
    error_fields |= {
        "failureCode": rng.choice(["X", None]),
        "status": rng.choice([429, "F"]),
    }
    result = error_fields | {
        "taskId": "t",
        "outputUrl": "true",
        "a.b": 1,
        "a": {"b": 2, "": []},
    }
    return rng.text_of(result) if str(file_name).endswith(".json") else None


def _generate_entry(rng: _FuzzRandom) -> dict:
    standard_names = (
        [layout.PREFLIGHT] * 3
        + [layout.REVIEW] * 2
        + [*layout.RECORD_FILES.values(), *layout.ARTIFACTS.values()]
    )
    edge_case_names = [
        None,
        "ql/a.png",
        "old/task.json",
        "Task.JSON",
        ".png",
        "a.b/c",
        "..md",
        "x.jpeg\n",
        "x.css",
    ]
    file_name = rng.mostly(rng.choice(standard_names), edge_case_names)
    minute = rng.randrange(-3, 3) * 25_000
    return make_entry(
        rng.hot(["latest", None, *RUN_IDS]),
        file_name,
        _generate_file_text(rng, file_name),
        minute,
        size_bytes=rng.mostly(5, [0, None, 2**40]),
        synced_at=at(minute + rng.choice([0, 0, 50_000])),
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables except the picture files. Log tables are shuffled, with 10% of rows duplicated."""
    rng, request_ids = _FuzzRandom(seed), range(400)
    calls_and_polls = [
        _generate_calls_and_polls(rng, request_id) for request_id in [*request_ids, 999]
    ]
    logs = {
        "run_requests": [
            _generate_request(rng, request_id) for request_id in request_ids
        ],
        "video_probes": [
            _probe(rng, "video", file_path=rng.hot(VIDEOS)) for _ in range(120)
        ],
        "image_probes": [
            _probe(rng, "image", file_path=rng.hot(IMAGES)) for _ in range(120)
        ],
        "prepared_probes": [
            _probe(
                rng,
                kind,
                request_id=rng.hot(request_ids),
                media_kind=rng.mostly(kind, ["sound", "video"], 0.05),
            )
            for kind in ("video", "image") * 400
        ],
        "service_calls": [row for calls, _ in calls_and_polls for row in calls],
        "task_polls": [row for _, polls in calls_and_polls for row in polls],
        "run_files": [_generate_entry(rng) for _ in range(1500)]
        + [make_entry("empty", None)],
    }
    # Give the hot-key sources valid probes so that enough requests pass validation.
    logs["video_probes"].append(
        make_probe(make_video_probe_output(), 4000, file_path=VIDEOS[0])
    )
    logs["image_probes"].append(
        make_probe(make_image_probe_output(), 4000, file_path=IMAGES[0])
    )
    for rows in logs.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    media_paths = sorted(
        {*VIDEOS, *IMAGES, "/w/unused", "/w/cast/deep/unused", "bare"}
        - {VIDEOS[5], IMAGES[5]}
    )
    return logs | {
        "media_files": [
            listed(path, rng.randrange(9), rng.choice([-100, 61, 3001]))
            for path in media_paths
        ]
    }
