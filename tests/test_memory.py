"""Memory that a Python worker keeps once a task is over."""

import subprocess
import sys

#: Counts word beginnings in texts of random letters and prints how many MB the process holds more than before.
TASK = """
import random, re
import pyarrow as pa
from deskpulse.functions.memory import release_unused
from deskpulse.llm.toxicity import _feature_counts

def held():
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) / 1024

rng = random.Random(3)
def text():
    return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(250))

batch = pa.record_batch([pa.array(text() for _ in range(4000)), pa.array([i % 2 for i in range(4000)], pa.int32())], ["text", "label"])
release_unused()
for counts in _feature_counts(iter([batch[:10]])):
    pass
release_unused()
before = held()
for counts in _feature_counts(iter([batch])):
    pass
del counts
print(held() - before)
"""


def test_a_task_gives_its_memory_back():
    done = subprocess.run([sys.executable, "-c", TASK], capture_output=True, text=True, check=True)
    assert float(done.stdout) < 58
