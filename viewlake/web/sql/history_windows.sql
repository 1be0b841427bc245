SELECT (number + 1)::INTEGER AS window_no, DATE '2024-05-01' + 30 * number::INTEGER AS window_start,
       least(window_start + 29, DATE '2026-02-28') AS window_end
FROM range(23) numbers(number)
