"""Two synthetic daily loads. The second applies every relevant kind of revision to the first."""

from datetime import date, datetime

from tests.support import make_response

RUN_TIME = datetime(2030, 2, 2, 6)
FIRST_DAY = date(2030, 2, 1)
SECOND_DAY = date(2030, 2, 2)

_MARS_IMPACT = {"location": "Mars", "arrivalTime": "2030-02-02T04:00Z"}


def _make_cme(*analyses):
    return {
        "activityID": "c1",
        "startTime": "2030-01-29T10:00Z",
        "sourceLocation": "N10W20",
        "cmeAnalyses": list(analyses),
    }


def _make_analysis(speed, first_impacts, second_impacts):
    model_runs = [
        {"link": "r1", "impactList": first_impacts},
        {"link": "r2", "impactList": second_impacts},
    ]
    return {"link": "a1", "speed": speed, "enlilList": model_runs}


def _make_storm(*kp_values):
    readings = [
        {
            "observedTime": f"2030-01-31T{18 + 3 * index}:00Z",
            "kpIndex": kp,
            "source": "ground",
        }
        for index, kp in enumerate(kp_values)
    ]
    return {"gstID": "g1", "startTime": "2030-01-31T15:00Z", "allKpIndex": readings}


_FLARE = {
    "flrID": "f1",
    "peakTime": "2030-01-31T23:55Z",
    "classType": "M2.3",
    "versionId": 2,
}
_OLD_FLARE = {"flrID": "f0", "peakTime": "2029-11-05T08:00Z", "classType": "C1"}
_MOVED_FLARE = {
    "flrID": "f1",
    "peakTime": "2030-02-01T00:05Z",
    "classType": "X1.0",
    "versionId": 1,
}

FIRST_LOAD = [
    make_response(
        1,
        "FLR",
        [_OLD_FLARE, _FLARE | {"note": "first"}, {"flrID": "f2"}],
        day=FIRST_DAY,
    ),
    make_response(
        2,
        "CME",
        [
            _make_cme(
                _make_analysis(
                    900, [_MARS_IMPACT, _MARS_IMPACT], [{"location": "Venus"}]
                ),
                {"link": "a2"},
            )
        ],
        day=FIRST_DAY,
    ),
    make_response(3, "GST", [_make_storm(7, 5)], day=FIRST_DAY),
]

SECOND_LOAD = [
    make_response(4, "FLR", [_FLARE, _MOVED_FLARE], day=SECOND_DAY),
    make_response(
        5,
        "CME",
        [_make_cme(_make_analysis(950, [{"location": "Io"}] * 2, []))],
        day=SECOND_DAY,
    ),
    make_response(6, "GST", [_make_storm(8)], day=SECOND_DAY),
    make_response(7, "FLR", [{"flrID": "f1"}, {"note": "no id"}], day=SECOND_DAY),
]
