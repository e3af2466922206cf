-- Watchlist flag of every merged person.
SELECT uuid, num_cpf, sensivel FROM @merged_persons@
