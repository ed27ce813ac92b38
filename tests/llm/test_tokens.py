import weakref

from ladderflow.llm.tokens import default_tokenizer_file, encoder_for
from ladderflow.tasks import run_task


def test_encoder_is_cached_across_tasks_and_evicted_by_unrelated_task():
    def yield_encoder_ref(batches):
        yield weakref.ref(encoder_for(default_tokenizer_file()))

    (first_ref,) = run_task(yield_encoder_ref, [])
    (second_ref,) = run_task(yield_encoder_ref, [])
    assert first_ref() is second_ref() is not None

    run_task(iter, [])
    assert first_ref() is None
